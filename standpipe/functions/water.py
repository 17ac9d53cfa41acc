"""Field survey constants and water source business rules shared across jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, nullifzero, when

from standpipe.functions.ratios import sum_or_zero
from standpipe.functions.text import is_one_of

# Water source types.
RIVER = "river"
SHARED_TAP = "shared_tap"
HOME_TAP = "tap_in_home"
BROKEN_HOME_TAP = "tap_in_home_broken"
WELL = "well"
SOURCE_TYPES = (RIVER, SHARED_TAP, HOME_TAP, BROKEN_HOME_TAP, WELL)

# Location types.
RURAL = "Rural"
URBAN = "Urban"

# Well test results, from best to worst.
CLEAN = "Clean"
CHEMICAL = "Contaminated: Chemical"
BIOLOGICAL = "Contaminated: Biological"
TEST_RESULTS = (CLEAN, CHEMICAL, BIOLOGICAL)

# Maximum biological reading at which water is safe to drink.
SAFE_POLLUTION_THRESHOLD = 0.01
# Queue times at or above this many minutes are unacceptable.
LONG_QUEUE_MINUTES = 30
# Maximum plausible queue time in minutes (one day).
MAX_QUEUE_MINUTES = 1440
# Quality scores range from 0 (worst) to this value (best).
MAX_QUALITY_SCORE = 10


def is_source_type(*source_types: str) -> Column:
    """Check whether the water source has one of the given types."""
    return is_one_of("type_of_water_source", *source_types)


def is_location_type(location_type: str) -> Column:
    """Check whether the location has the given type."""
    return is_one_of("location_type", location_type)


def is_first_visit() -> Column:
    """Check whether this is the first visit to the water source."""
    return col("visit_count") == 1


def queue_minutes() -> Column:
    """Return the queue time, or null if there was no queue so that averages exclude the visit."""
    return nullifzero("time_in_queue")


def valid_queue_minutes() -> Column:
    """Return the queue time, including 0, or null if it is out of range (a data entry error)."""
    queue_time = col("time_in_queue")
    return when(queue_time.between(0, MAX_QUEUE_MINUTES), queue_time)


def valid_quality_score() -> Column:
    """Return the surveyor's quality score, or null if it is out of range."""
    score = col("subjective_quality_score")
    return when(score.between(0, MAX_QUALITY_SCORE), score)


def people_served(condition: Column | None = None) -> Column:
    """Aggregate function: return the total number of people served, or 0 if none are recorded."""
    people = col("number_of_people_served")
    return sum_or_zero(people if condition is None else when(condition, people))
