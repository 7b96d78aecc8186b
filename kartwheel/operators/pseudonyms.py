"""Replace e-mails by pseudonyms that only the holder of a secret can compute."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from kartwheel.functions.text import lower_key

PERSONAL = ("forename", "surname", "password")


def pseudonym(email: Column | str, secret: str) -> Column:
    """The HMAC-SHA256 of a lower-cased e-mail, as hex text; null stays null.

    Two hashes with differently padded keys make an HMAC, so that a list of
    e-mails is of no use without the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.unhex(F.lit(bytes(b ^ pad for b in key).hex())) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, lower_key(email).cast("binary")), 256))), 256)
