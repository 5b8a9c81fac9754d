"""Key columns and default job scope. Every job accepts parameters that override its scope."""

from datetime import date

# A series is one item in one store; its daily rows are also keyed by date.
SERIES_KEYS = ("store_nbr", "item_nbr")
SERIES_DAY_KEYS = (*SERIES_KEYS, "date")

# The modelling snapshot: one state, its largest families, and a sample for quick experiments.
STATE = "Maravel"
N_FAMILIES = 3
SAMPLE_SIZE = 300_000
SEED = 42

# The modelling quarter. Models are trained on January and February and tested on March.
QUARTER_START = date(2014, 1, 1)
QUARTER_END = date(2014, 3, 31)
QUARTER_CUTOFF = date(2014, 3, 1)

# First validation date for jobs that use the full history.
HISTORY_CUTOFF = date(2017, 7, 1)

# Planner view: rows per forecast window, and the minimum days of data for an item to be listed.
HORIZON = 7
MAX_HORIZON = 30
MIN_DAYS = 20

# Start date of the window selected from logged forecasts.
LOGGED_WINDOW_START = date(2016, 11, 15)

# Number of batches a stored feed is split into when it is merged or replayed as a stream.
N_BATCHES = 3

# Input length of the sequence models in days, and the maximum autocorrelation lag.
SEQUENCE_DAYS = 14
MAX_LAG = 30
