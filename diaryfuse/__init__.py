"""Survey microdata preparation and statistical matching on Spark.

The package turns a household travel-diary survey (households, people,
diary days, trips and trip stages) into analysis tables and fuses it with a
second, population activity survey:

* ``plans.trips``    - the trip baseline: adults' trips in England with person
  context, cycling flags, labels and per-trip walking and cycling totals.
* ``plans.persons``  - each adult's weekly walking and cycling time.
* ``plans.donors``   - the activity survey recoded into the diary categories.
* ``plans.fusion``   - a tiered, weighted random hot deck giving every adult
  the recreational activity values of one similar respondent.
* ``plans.build``    - the end-to-end build that writes the four outputs.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function,
so plans compose with ``DataFrame.transform`` and stay inside Catalyst.
``jobs`` exposes each operation as a function of ``(spark, data_dir)`` over the
Parquet tables in ``data_dir``.
"""

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig

__all__ = ["DEFAULT_CONFIG", "SurveyConfig"]
