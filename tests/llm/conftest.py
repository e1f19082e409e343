"""The shared Spark session for the training-data tests."""

from tests.conftest import spark  # the fixture is used by name
