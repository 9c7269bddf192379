"""What the tests share: a session, builders of rows and messages, DuckDB access and row comparison."""

import pytest

pytest.register_assert_rewrite("tests.support.results")
