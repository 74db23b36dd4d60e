"""Tests for the JDBC connection settings of the relational database copy."""

from dataclasses import replace

import pytest
from meterhouse.sources.database import URL_VARIABLE, get_jdbc_url


def test_converts_database_url_to_jdbc_url(spark, monkeypatch):
    # The host and credentials are fake, and no connection is opened.
    monkeypatch.setenv(
        URL_VARIABLE, "postgresql://ana:a%40b+c@db.invalid:5433/dw?sslmode=require"
    )
    expected = "jdbc:postgresql://db.invalid:5433/dw?sslmode=require&user=ana&password=a%40b%2Bc"
    assert get_jdbc_url(spark) == expected
