"""Tests for target and history periods."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from offertrail.periods import Calendar, Period


@given(st.dates(date(1900, 1, 1), date(2100, 1, 1)), st.integers(1, 60))
def test_history_and_target_cover_span_without_overlap(latest_date, history_days):
    for make_calendar in (Calendar.week_of, Calendar.ending_on):
        calendar = make_calendar(latest_date, history_days)
        assert latest_date in calendar.target.days()
        assert (calendar.history.length, calendar.target.length) == (history_days, 7)
        assert calendar.history.days() + calendar.target.days() == calendar.span.days()


def test_history_crosses_year_boundary():
    history = Calendar.week_of(date(2021, 1, 6)).history
    assert history == Period(date(2020, 12, 14), date(2021, 1, 3))


def test_min_and_max_dates_do_not_overflow():
    assert Calendar.week_of(date.max).target.last == date.max
    assert Calendar.week_of(date.min).span == Calendar.week_of(date.min).target
    assert Calendar.week_of(date.min).history.days() == []


def test_all_periods_are_empty_without_prints():
    calendar = Calendar.week_of(None)
    assert calendar.span.days() == calendar.target.with_days_before(21).days() == []


def test_calendar_rejects_zero_history_days():
    with pytest.raises(ValueError, match="history_days"):
        Calendar(date(2020, 11, 30), 0)
