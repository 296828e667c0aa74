"""Codebook of the survey build.

Every threshold, code list and bin edge the plans use lives here, so a survey
release with other codes needs a new ``SurveyConfig``, not new operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

INF = float("inf")


@dataclass(frozen=True)
class Bins:
    """Numeric bins given by ascending ``edges`` and one label per interval.

    ``closed`` is the side each interval includes: ``"left"`` gives
    ``[lo, hi)``, ``"right"`` gives ``(lo, hi]``.
    """

    edges: tuple[float, ...]
    labels: tuple[int, ...]
    closed: str = "left"

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) - 1:
            raise ValueError("Bins need exactly one label per interval")
        if list(self.edges) != sorted(self.edges):
            raise ValueError("Bin edges must be ascending")
        if self.closed not in ("left", "right"):
            raise ValueError("closed must be 'left' or 'right'")


@dataclass(frozen=True)
class MatchTier:
    """One tier of the hot deck: recipient column -> donor column, in order."""

    tier: int
    keys: tuple[tuple[str, str], ...]

    @property
    def recipient_keys(self) -> list[str]:
        return [r for r, _ in self.keys]

    @property
    def donor_keys(self) -> list[str]:
        return [d for _, d in self.keys]


# Activity-survey region names and the diary survey's region codes 1..9.
REGION_CODES: tuple[tuple[str, int], ...] = (
    ("North East", 1),
    ("North West", 2),
    ("Yorkshire", 3),
    ("East Midlands", 4),
    ("West Midlands", 5),
    ("East", 6),
    ("London", 7),
    ("South East", 8),
    ("South West", 9),
)

# Age in years -> diary age band 8..21; bands include their lower edge.
AGE_BANDS = Bins(
    edges=(18, 19, 20, 21, 26, 30, 40, 50, 60, 65, 70, 75, 80, 85, INF),
    labels=(8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21),
    closed="left",
)

# Respondents' weekly hours walking in 10+ minute bouts -> classes 1..4.
DONOR_WALK_BINS = Bins(edges=(-INF, 2.5, 5, 10, INF), labels=(1, 2, 3, 4), closed="left")

# Diary people's rounded weekly utility-walking hours -> classes 1..4.
RECIPIENT_WALK_BINS = Bins(edges=(-INF, 0, 2, 4, INF), labels=(1, 2, 3, 4), closed="right")

# Trip length bands in miles (under 1, 1 to under 2, 2 to under 5, 5 to under 10, 10 to under 25,
# 25 and over) -> bands 1..6.
TRIP_DISTANCE_BINS = Bins(edges=(0, 1, 2, 5, 10, 25, INF), labels=(1, 2, 3, 4, 5, 6), closed="left")

TIER_ONE = MatchTier(
    tier=1,
    keys=(
        ("Age_B01ID", "ageband"),
        ("Sex_B01ID", "male"),
        ("HHoldGOR_B02ID", "region"),
        ("EthGroupTS_B02ID", "nonwhite"),
        ("bin_WalkTime_h", "bin_dur_walk10_all_wk"),
        ("BicycleFreq_B01ID", "bin_days_cycle_all_wk"),
    ),
)

TIER_TWO = MatchTier(
    tier=2,
    keys=(
        ("Age_B01ID", "ageband"),
        ("Sex_B01ID", "male"),
        ("HHoldGOR_B02ID", "region"),
        ("bin_WalkTime_h", "bin_dur_walk10_all_wk"),
    ),
)


@dataclass(frozen=True)
class SurveyConfig:
    """Parameters of the build; the defaults describe the diary survey."""

    # cohort
    start_year: int = 2004
    adult_bands: tuple[int, int] = (8, 20)  # inclusive age-band range
    diary_flag: int = 1  # W1 value of people who kept a travel diary
    region_below: int = 10  # English regions are coded below this

    # trips
    short_walk_mode: int = 1  # MainMode_B03ID of a short walk
    cycle_mode: int = 3  # MainMode_B03ID of a bicycle trip
    short_walk_extra_copies: int = 6  # short walks are counted 1 + 6 times
    walk_stage_mode: int = 1  # StageMode_B04ID
    cycle_stage_mode: int = 2  # StageMode_B04ID
    just_walk_purpose: int = 17  # TripPurpose_B01ID excluded from utility walking
    utility_walk_min_minutes: int = 10  # a utility walk stage lasts longer than this
    sixty_plus_band: int = 16  # first age band labelled '60plus'
    sex_labels: tuple[tuple[int, str], ...] = ((1, "Male"), (2, "Female"))
    young_label: str = "16.59"
    old_label: str = "60plus"
    missing_label: str = "NA"
    trip_distance_bins: Bins = TRIP_DISTANCE_BINS

    # people
    regular_cyclist_codes: tuple[int, ...] = (1, 2)
    other_cycling_codes: tuple[int, ...] = (3, 4, 5, 6, 7, -8, -9, -10)
    no_cycling_last_year_codes: tuple[int, ...] = (2, 3)  # Cycle12_B01ID
    recipient_walk_bins: Bins = RECIPIENT_WALK_BINS

    # donors
    donor_age_exclusive: tuple[int, int] = (17, 85)
    region_codes: tuple[tuple[str, int], ...] = REGION_CODES
    male_codes: tuple[tuple[int, int], ...] = ((1, 1), (0, 2))
    nonwhite_codes: tuple[tuple[int, int], ...] = ((0, 1), (1, 2))
    age_bands: Bins = AGE_BANDS
    donor_walk_bins: Bins = DONOR_WALK_BINS
    donor_cycling_days_above: float = 0.75

    # fusion
    tiers: tuple[MatchTier, ...] = field(default=(TIER_ONE, TIER_TWO))
    weight_column: str = "weightla_truepop"
    seed: int = 42


DEFAULT_CONFIG = SurveyConfig()
