import os
import tempfile

import pytest

from txnrisk.operators.profile import columns_of_type
from txnrisk.schemas import NUMERIC_COLUMNS, TEXT_COLUMNS
from txnrisk.sources import tables


def test_columns_by_type(spark, small_dir):
    df = tables.transactions(spark, small_dir)
    assert columns_of_type(df, "numeric") == ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]
    assert set(columns_of_type(df, "text")) == set(TEXT_COLUMNS)
    assert set(NUMERIC_COLUMNS) == set(columns_of_type(df, "numeric"))
