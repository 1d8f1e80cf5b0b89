"""Named jobs.  Each takes (spark, data_dir), reads the stored tables it needs
from `data_dir` and returns a DataFrame."""
