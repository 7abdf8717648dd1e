"""Column expressions used by the jobs; all run inside the JVM except ``title_key``."""
from reelrank.functions.ratings import is_half_star, utc_date, utc_month, epoch_ts

__all__ = [
           "is_half_star", "utc_date", "utc_month", "epoch_ts"]
