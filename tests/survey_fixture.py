"""A hand-sized survey built row by row, written as Parquet tables.

Households 1..3, people 1..5, trips 10..60, stages 1..6 and donors 100..104;
columns not given are NULL, except SurveyYear (2010) and W1 (1).
"""

from diaryfuse.schemas import INPUT_SCHEMAS

HOUSEHOLDS = [
    {"HouseholdID": 1, "HHoldGOR_B02ID": 7},
    {"HouseholdID": 2, "HHoldGOR_B02ID": 10},
    {"HouseholdID": 3, "HHoldGOR_B02ID": -8},
]
PEOPLE = [
    {"IndividualID": 1, "HouseholdID": 1, "Age_B01ID": 13, "Sex_B01ID": 1, "EthGroupTS_B02ID": 1,
     "BicycleFreq_B01ID": 1, "Cycle12_B01ID": 1},
    {"IndividualID": 2, "HouseholdID": 1, "Age_B01ID": 16, "Sex_B01ID": 2, "EthGroupTS_B02ID": 2,
     "BicycleFreq_B01ID": 2, "Cycle12_B01ID": 2},
    {"IndividualID": 3, "HouseholdID": 1, "Age_B01ID": 7, "Sex_B01ID": 1, "EthGroupTS_B02ID": 1,
     "BicycleFreq_B01ID": 7, "Cycle12_B01ID": 1},
    {"IndividualID": 4, "HouseholdID": 2, "Age_B01ID": 13, "Sex_B01ID": 1, "EthGroupTS_B02ID": 1,
     "BicycleFreq_B01ID": 7, "Cycle12_B01ID": 1},
    {"IndividualID": 5, "HouseholdID": 3, "Age_B01ID": 20, "Sex_B01ID": 2, "EthGroupTS_B02ID": 1,
     "BicycleFreq_B01ID": -9, "Cycle12_B01ID": 1},
]
TRIPS = [
    {"TripID": 10, "IndividualID": 1, "HouseholdID": 1, "MainMode_B03ID": 1, "TripPurpose_B01ID": 1},
    {"TripID": 20, "IndividualID": 1, "HouseholdID": 1, "MainMode_B03ID": 3, "TripPurpose_B01ID": 1},
    {"TripID": 30, "IndividualID": 1, "HouseholdID": 1, "MainMode_B03ID": 2, "TripPurpose_B01ID": 17},
    {"TripID": 40, "IndividualID": 3, "HouseholdID": 1, "MainMode_B03ID": 1, "TripPurpose_B01ID": 1},
    {"TripID": 50, "IndividualID": 4, "HouseholdID": 2, "MainMode_B03ID": 3, "TripPurpose_B01ID": 1},
    {"TripID": 60, "IndividualID": 5, "HouseholdID": 3, "MainMode_B03ID": 5, "TripPurpose_B01ID": 1},
]
STAGES = [
    {"StageID": 1, "TripID": 10, "StageMode_B04ID": 1, "StageTime": "16", "StageDistance": "0.75"},
    {"StageID": 2, "TripID": 20, "StageMode_B04ID": 2, "StageTime": "30", "StageDistance": "5.0"},
    {"StageID": 3, "TripID": 20, "StageMode_B04ID": 1, "StageTime": " 10", "StageDistance": "0.5 "},
    {"StageID": 4, "TripID": 20, "StageMode_B04ID": 1, "StageTime": "11", "StageDistance": "0.5"},
    {"StageID": 5, "TripID": 30, "StageMode_B04ID": 1, "StageTime": "60", "StageDistance": "3"},
    {"StageID": 6, "TripID": 99, "StageMode_B04ID": 1, "StageTime": "20", "StageDistance": "1.0"},
]
DONORS = [
    {"id": 100, "age": 30, "male": 1, "nonwhite": 0, "region": "London", "dur_walk10_all_wk": 2.5,
     "days_cycle_all_wk": 1.0, "weightla_truepop": 1.0, "dur_walk10_healthrec_wk": 3.0},
    {"id": 101, "age": 39, "male": 1, "nonwhite": 0, "region": "London", "dur_walk10_all_wk": 4.75,
     "days_cycle_all_wk": 2.0, "weightla_truepop": 3.0, "dur_walk10_healthrec_wk": 1.0},
    {"id": 102, "age": 60, "male": 0, "nonwhite": 0, "region": "London", "dur_walk10_all_wk": None,
     "days_cycle_all_wk": 0.75, "weightla_truepop": 2.0, "dur_walk10_healthrec_wk": 5.0},
    {"id": 103, "age": 85, "male": 0, "nonwhite": 1, "region": "London", "dur_walk10_all_wk": 0.0,
     "days_cycle_all_wk": 0.0, "weightla_truepop": 1.0, "dur_walk10_healthrec_wk": 0.0},
    {"id": 104, "age": 61, "male": 0, "nonwhite": None, "region": "London", "dur_walk10_all_wk": 0.0,
     "days_cycle_all_wk": 0.0, "weightla_truepop": 1.0, "dur_walk10_healthrec_wk": 0.0},
]


def table(spark, name, rows):
    schema = INPUT_SCHEMAS[name]
    defaults = {"SurveyYear": 2010, "W1": 1, "male": 0, "weightla_truepop": 0.0}
    full = []
    for row in rows:
        full.append(tuple(row.get(f.name, defaults.get(f.name)) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def write_survey(spark, folder, **overrides):
    """Write the six tables as ``<folder>/<name>.parquet``; ``overrides`` replaces a table's rows."""
    content = {"households": HOUSEHOLDS, "individuals": PEOPLE, "diary_days": [], "trips": TRIPS,
               "stages": STAGES, "activity_respondents": DONORS}
    content.update(overrides)
    for name, rows in content.items():
        table(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
