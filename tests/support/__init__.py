"""Shared test inputs, expected results and helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.expected")
