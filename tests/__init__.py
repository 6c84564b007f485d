"""Test suite for saverscope."""

import pytest

pytest.register_assert_rewrite("tests.support")
