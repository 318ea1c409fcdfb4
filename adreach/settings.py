"""Campaign parameters: the dates every feature is measured against."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class DateRange:
    """Inclusive date range; a missing bound means open-ended."""

    lower: date | None = None
    upper: date | None = None


@dataclass(frozen=True)
class Campaign:
    """A campaign flight and the day features are measured on.

    ``start`` and ``end`` are both inclusive.  ``as_of`` is the day
    for recency; it is a parameter so reruns give the same answer.
    """

    start: date = date(2021, 9, 6)
    end: date = date(2021, 9, 13)
    as_of: date = date(2021, 9, 21)

    @property
    def before(self) -> DateRange:
        """Every day before the first campaign day."""
        return DateRange(None, self.start - timedelta(days=1))

    @property
    def during(self) -> DateRange:
        """The campaign days, both ends included."""
        return DateRange(self.start, self.end)


# The campaign under study: 2021-09-06 to 2021-09-13, measured on 2021-09-21.
DEFAULT_CAMPAIGN = Campaign()


@dataclass(frozen=True)
class DetailWindows:
    """Windows of the detail-row export, kept for output compatibility.

    The detail export counts the first campaign day both as "before" and as
    "during", has no end to "during", counts exposures over all dates and does
    not cap recency at ``as_of``.
    """

    before: DateRange
    during: DateRange
    as_of: date

    @classmethod
    def for_campaign(cls, campaign: Campaign) -> DetailWindows:
        return cls(
            before=DateRange(None, campaign.start),
            during=DateRange(campaign.start, None),
            as_of=campaign.as_of,
        )
