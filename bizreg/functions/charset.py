"""Windows-1252 text on top of Spark's ISO-8859-1 decoder.

Delivery files are Windows-1252.  Spark 4 refuses that charset name unless a
legacy session switch is on, so files are read as ISO-8859-1, which maps each
byte to the code point of the same number, and the 0x80-0x9F range, the only
place where the two code pages differ, is then translated.  This keeps the
decoding inside the CSV scan and needs no session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of Windows-1252 bytes 0x80-0x9F that differ from ISO-8859-1,
# taken from the standard code page; the five undefined bytes stay as they are.
_DEFINED = "".join(
    chr(b) for b in range(0x80, 0xA0) if bytes([b]).decode("cp1252", errors="ignore")
)

FROM_LATIN1 = _DEFINED
TO_CP1252 = "".join(bytes([ord(c)]).decode("cp1252") for c in _DEFINED)

READ_ENCODING = "ISO-8859-1"


def latin1_to_cp1252(text: Column | str) -> Column:
    """Re-map text decoded as ISO-8859-1 to what Windows-1252 decoding gives."""
    c = F.col(text) if isinstance(text, str) else text
    return F.translate(c, FROM_LATIN1, TO_CP1252)


def decode_cp1252(raw: Column | str) -> Column:
    """Decode Windows-1252 bytes (a binary column) into text."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return latin1_to_cp1252(F.decode(c, READ_ENCODING))
