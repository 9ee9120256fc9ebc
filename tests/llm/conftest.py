import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import get_physical_plan


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def assert_native():
    """Yield a check that a plan has no Python operators, and apply it to every Parquet write."""
    original_write = DataFrameWriter.parquet

    def check_plan(df):
        assert not re.search(
            "EvalPython|InPandas|InArrow|PythonRDD", get_physical_plan(df)
        )

    def check_plan_and_write(writer, *args, **kwargs):
        check_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", check_plan_and_write):
        yield check_plan
