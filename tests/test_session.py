"""Test that only entry points modify the SparkSession config and that they preserve user settings."""

import pytest

from radiofleet.session import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_SETTING,
    SHUFFLE_CLEANUP_SETTING,
    entry_point,
)
from radiofleet.sources.scratch import materialize


def tuning(session):
    return [
        session.conf.get(key, None)
        for key in (ARROW_BATCH_SETTING, SHUFFLE_CLEANUP_SETTING)
    ]


@pytest.fixture
def plain(spark):
    session = spark.newSession()
    for key in (ARROW_BATCH_SETTING, SHUFFLE_CLEANUP_SETTING):
        session.conf.unset(key)
    return session


def test_materialize_does_not_modify_config(plain, monkeypatch):
    monkeypatch.delattr(type(plain.conf), "set")
    assert materialize(plain.range(3).repartition(2)).count() == 3


def test_entry_point_enables_shuffle_cleanup_only_during_call(plain):
    assert entry_point(entry_point(tuning))(plain) == [str(ARROW_BATCH_BYTES), "true"]
    assert tuning(plain) == [str(ARROW_BATCH_BYTES), None]
    with pytest.raises(ZeroDivisionError):
        entry_point(lambda _: 1 / 0)(plain)
    assert tuning(plain) == [str(ARROW_BATCH_BYTES), None]


def test_entry_point_preserves_user_settings(plain):
    plain.conf.set(ARROW_BATCH_SETTING, "1000")
    plain.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
    assert entry_point(tuning)(plain) == tuning(plain) == ["1000", "false"]
