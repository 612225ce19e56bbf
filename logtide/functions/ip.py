"""IPv4 addresses as numbers.

An address is readable only when it is exactly four dot-separated decimal
octets in 0-255 (1 to 3 digits each).  IPv6, empty text, ``-`` and octets
above 255 give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"

# Bits of the address used as the equality key of range lookups: ranges are
# cut into /16 blocks, so a lookup is an equi-join on the block plus a range test.
BLOCK_SHIFT = 16


def ipv4_to_num(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a dotted IPv4 address, else NULL."""
    octets = [F.regexp_extract(ip, _DOTTED, i).try_cast("bigint") for i in range(1, 5)]
    shaped = ip.rlike(_DOTTED)
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    value = (octets[0] * 16777216) + (octets[1] * 65536) + (octets[2] * 256) + octets[3]
    return F.when(shaped & in_range, value)


def ip_block(ip_num: Column) -> Column:
    """The /16 block of an address number."""
    return F.shiftright(ip_num, BLOCK_SHIFT)
