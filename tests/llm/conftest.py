import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds (doc_id, text, content) rows; the name of the extra column is one that the operators use themselves."""

    def build(texts):
        return spark.createDataFrame(
            [(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, content string"
        )

    return build
