import pytest

from tests.conftest import data_root, odd_dir, sf001, spark


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up rows: nulls, empty and wordless texts, copies, a near copy, a repeated row and clashing columns."""
    base = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, base), (2, base.upper()), (3, base.replace("word30", "other")), (4, None), (5, ""), (6, "!!! ..."),
        (7, "one two"), (7, "one two"), (None, "no id here"), (8, "x" * 5000), (9, "Grüße aus ÄÖÜ \U0001f600 " * 30),
    ]
    return spark.createDataFrame([(*r, "a", 1.0, "b") for r in rows], "doc_id long, text string, score string, h1 double, words string")
