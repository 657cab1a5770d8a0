-- The account features under the names that warehouse reports use.
SELECT
    * EXCEPT (
        first_activity, last_activity, avg_session_length, avg_session_30d, features_adopted, adopted_features,
        unique_features, features_list, total_features_adopted, adoption_breadth_score, adopted_items,
        unique_event_types, engagement_declining, activity_trend, avg_events_per_day, property_added_count,
        tenant_added_count, lease_signed_count, rent_payment_received_count, maintenance_request_created_count,
        report_generated_count
    ),
    first_activity AS first_activity_date,
    last_activity AS last_activity_date,
    avg_session_length AS avg_session_length_mins,
    avg_session_30d AS avg_session_length_30d,
    property_added_count AS properties_added,
    tenant_added_count AS tenants_added,
    lease_signed_count AS leases_signed,
    rent_payment_received_count AS payments_received,
    maintenance_request_created_count AS maintenance_requests,
    report_generated_count AS reports_generated,
    unique_features AS unique_features_adopted,
    nullif(array_join(array_sort(adopted_features), ', '), '') AS adopted_features
FROM features
