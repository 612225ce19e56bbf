"""Defaults shared by the jobs.  Every job takes these as parameters."""

# Site prefix in front of every content URL; its length decides where the
# content path starts when the prefix is missing.
SITE_PREFIX = "http://www.site.test/"

# Zone in which formatted log times are rendered.
DEFAULT_TZ = "UTC"

# Content kind the daily reports are about.
DEFAULT_KIND = "video"

# Day the daily reports run for when none is given (yyyyMMdd).
DEFAULT_DAY = "20240311"

# Number of videos kept per city in the city report.
DEFAULT_TOP_N = 3

# City for addresses outside every range or not in dotted IPv4 form.
UNKNOWN_CITY = "unknown"

# Time given to log lines whose bracketed time cannot be read.
EPOCH_TEXT = "1970-01-01 00:00:00"
EPOCH_DAY = "19700101"

# Raw log token positions (0-based, split on single spaces).
RAW_IP_TOKEN = 0
RAW_TIME_TOKENS = (3, 4)
RAW_TRAFFIC_TOKEN = 9
RAW_URL_TOKEN = 11
RAW_MIN_TOKENS = 12

# Columns of the clean access table, in order.
ACCESS_COLUMNS = ("url", "cms_type", "cms_id", "traffic", "ip", "city", "time", "day")
