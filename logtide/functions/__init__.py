"""Column expressions used by the jobs; all are built-in Spark functions."""

from logtide.functions.ip import ip_block, ipv4_to_num
from logtide.functions.text import field, split_fields, split_keep_all, strict_int, strict_long
from logtide.functions.urls import content_path, url_too_short, with_url_parts

__all__ = [
    "content_path", "field", "ip_block", "ipv4_to_num",
     "split_fields", "split_keep_all", "strict_int",
    "strict_long", "url_too_short", "with_url_parts",
]
