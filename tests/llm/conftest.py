import pytest


@pytest.fixture
def nothing_broadcast(configure, monkeypatch):
    """Force large-table plans by disabling broadcast joins and salting even small groups."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("flowslice.operators.lookup.BROADCAST_BYTES", -1)
    monkeypatch.setattr("flowslice.operators.lookup.ROWS_PER_SALT", 2)


@pytest.fixture
def no_python(monkeypatch):
    """Fail the test if it uses a Python UDF."""
    monkeypatch.setattr(
        "pyspark.sql.udf._wrap_function", lambda *_: pytest.fail("runs Python")
    )
