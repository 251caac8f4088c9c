import pytest


@pytest.fixture
def texts(spark):
    """Build a documents table from (id, text) rows, with a clashing extra column."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows],
                                     "doc_id long, text string, start string")
    return make
