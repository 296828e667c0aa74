"""Declared schemas of the input tables and the column lists of each output.

Inputs are conformed to these by column name (never by position), so files
with extra or reordered columns read the same way.
"""

from __future__ import annotations

from pyspark.sql import types as T

B, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HOUSEHOLDS = _schema(
    ("HouseholdID", B), ("PSUID", B), ("SurveyYear", I), ("HHoldGOR_B02ID", I),
    ("HHoldNumPeople", I), ("HHoldAreaType_B01ID", I), ("W3", D),
)

INDIVIDUALS = _schema(
    ("IndividualID", B), ("HouseholdID", B), ("SurveyYear", I), ("PersNo", I), ("W1", I),
    ("W2", D), ("Age_B01ID", I), ("Sex_B01ID", I), ("CarAccess_B01ID", I),
    ("BicycleFreq_B01ID", I), ("WalkFreq_B01ID", I), ("Cycle12_B01ID", I), ("NSSec_B03ID", I),
    ("IndIncome2002_B02ID", I), ("EthGroupTS_B02ID", I),
)

DIARY_DAYS = _schema(
    ("DayID", B), ("IndividualID", B), ("HouseholdID", B), ("SurveyYear", I), ("TravDay", I),
    ("TravelWeekDay_B01ID", I), ("DiaryDate", T.TimestampType()),
)

TRIPS = _schema(
    ("SurveyYear", I), ("TripID", B), ("DayID", B), ("IndividualID", B), ("HouseholdID", B),
    ("PSUID", B), ("W5", D), ("W5xHH", D), ("TravDay", I), ("SeriesCall_B01ID", I),
    ("ShortWalkTrip_B01ID", I), ("NumStages", I), ("MainMode_B03ID", I), ("MainMode_B04ID", I),
    ("MainMode_B11ID", I), ("TripPurpose_B01ID", I), ("TripPurpose_B02ID", I),
    ("TripPurpose_B04ID", I), ("TripTotalTime", I), ("TripTravTime", I), ("TripDisIncSW", D),
    ("TripDisExSW", D), ("JJXSC", D), ("JOTXSC", D), ("JTTXSC", D), ("JD", D),
)

# The stage extract as delivered: distance and time are free text.
STAGES_RAW = _schema(
    ("SurveyYear", I), ("StageID", B), ("TripID", B), ("DayID", B), ("IndividualID", B),
    ("HouseholdID", B), ("PSUID", B), ("VehicleID", B), ("StageShortWalk_B01ID", I),
    ("IndTicketID", B), ("PersNo", I), ("TravDay", I), ("JourSeq", I), ("StageMode_B03ID", I),
    ("StageMode_B04ID", I), ("StageMode_B11ID", I), ("StageSeq", I), ("StageDistance", S),
    ("StageDistance_B01ID", I), ("StageTime", S), ("StageTime_B01ID", I), ("StageMain_B01ID", I),
    ("W5", D), ("W5xHH", D), ("SSXSC", D), ("STTXSC", D), ("SD", D),
)

# The same extract once distance (miles) and time (minutes) are typed.
STAGES = T.StructType(
    [
        T.StructField(f.name, {"StageDistance": D, "StageTime": I}.get(f.name, f.dataType), True)
        for f in STAGES_RAW.fields
    ]
)

ACTIVITY_RESPONDENTS = _schema(
    ("id", B), ("age", I), ("male", I), ("nonwhite", I), ("region", S),
    ("dur_walk10_all_wk", D), ("days_cycle_all_wk", D), ("weightla_truepop", D),
    ("mets_sport_wk", D), ("dur_walk10_healthrec_wk", D), ("dur_cycle_rec_wk", D),
    ("sports", T.ArrayType(S, True)),
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "households": HOUSEHOLDS,
    "individuals": INDIVIDUALS,
    "diary_days": DIARY_DAYS,
    "trips": TRIPS,
    "stages": STAGES_RAW,
    "activity_respondents": ACTIVITY_RESPONDENTS,
}

# The 26 trip columns the baseline uses.
TRIP_COLUMNS = [f.name for f in TRIPS.fields]

# The 11 person columns the later jobs use.
PERSON_COLUMNS = [
    "IndividualID", "HouseholdID", "Age_B01ID", "Sex_B01ID", "CarAccess_B01ID",
    "BicycleFreq_B01ID", "WalkFreq_B01ID", "Cycle12_B01ID", "NSSec_B03ID",
    "IndIncome2002_B02ID", "EthGroupTS_B02ID",
]

# Person columns carried onto each trip.
TRIP_PERSON_COLUMNS = [
    "Age_B01ID", "Sex_B01ID", "CarAccess_B01ID", "NSSec_B03ID", "IndIncome2002_B02ID",
    "EthGroupTS_B02ID",
]

# Trip columns of the baseline (purposes B01 and B02 are used, not kept).
BASELINE_TRIP_COLUMNS = [
    c for c in TRIP_COLUMNS if c not in ("TripID", "TripPurpose_B01ID", "TripPurpose_B02ID")
]

STAGE_TOTAL_COLUMNS = [
    "SumWStageDistance", "SumWStageTime", "SumutilWStageDistance", "SumutilWStageTime",
    "SumCStageDistance", "SumCStageTime",
]

TRIP_BASELINE_COLUMNS = (
    ["TripID", "source_trip_id", "copy_no"]
    + BASELINE_TRIP_COLUMNS
    + TRIP_PERSON_COLUMNS
    + ["HHoldGOR_B02ID", "now_cycle", "Pcyc", "Cycled", "cyclist", "Sex", "Age", "agesex"]
    + STAGE_TOTAL_COLUMNS
)

PERSON_ACTIVITY_COLUMNS = PERSON_COLUMNS + [
    "HHoldGOR_B02ID", "WalkTime", "utilWalkTime", "CycleTime", "WalkTime_h", "utilWalkTime_h",
    "CycleTime_h", "bin_WalkTime_h",
]

DONOR_COLUMNS = [f.name for f in ACTIVITY_RESPONDENTS.fields if f.name != "sports"]

HARMONISED_DONOR_COLUMNS = DONOR_COLUMNS + ["ageband", "bin_dur_walk10_all_wk", "bin_days_cycle_all_wk"]

FUSED_COLUMNS = [
    "IndividualID", "Age_B01ID", "Sex_B01ID", "HHoldGOR_B02ID", "EthGroupTS_B02ID", "WalkTime",
    "CycleTime", "match_tier", "id", "weightla_truepop", "mets_sport_wk", "walkAPS", "cycleAPS",
]

# Donor values handed to a recipient, and the recipient columns kept beside them.
DONATED_COLUMNS = ["id", "weightla_truepop", "mets_sport_wk", "dur_walk10_healthrec_wk", "dur_cycle_rec_wk"]
DONOR_VALUE_COLUMNS = [c for c in DONOR_COLUMNS if c not in ("male", "nonwhite", "region")] + ["sports"]
RECIPIENT_OUTPUT_COLUMNS = [
    "IndividualID", "Age_B01ID", "Sex_B01ID", "HHoldGOR_B02ID", "EthGroupTS_B02ID", "WalkTime",
    "CycleTime",
]
