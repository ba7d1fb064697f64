"""Secrets in texts: known forms, and strings that nothing around them explains.

Known forms are assignments to a telling name, access key ids and long hexadecimal
strings.  Any other long string near a telling word is judged by compression: zstd
is primed with common identifiers and with the text around the string, and the
bytes that the string adds are set against its length.  Names, paths and repeated
text compress; keys don't.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import zstandard
from pyspark.sql import DataFrame

from stormtally.llm.per_text import with_columns

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KNOWN = ("assign", "access", "hex")
NOVEL = "novel"
TELLING = re.compile(r"key|secret|token|passw|credential|bearer|authori[sz]ation|private|signature", re.I | re.A)
SHORTEST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
#: From the end of one candidate to the next, if that begins the next line, be it quoted or marked as a comment.
#: In strings of code a line may end with a written-out \n.
LINE_BREAK = re.compile(r"(?:[^\w\n]*\n|\\n)[^\w\n+/=-]*")
#: How far before a string a telling word may end, and how much text on either side primes the compression.
NEAR, AROUND = 40, 400
#: Added bytes per character from which a string counts as incompressible.
NOVELTY = 0.8
#: What keys are written in.  Long random strings of these compress although nothing repeats in them, so they are
#: measured against random ones: how much of their added bytes is enough.
ALPHABETS = (string.digits, string.digits + "ABCDEF", string.digits + string.ascii_uppercase,
             string.digits + string.ascii_lowercase, string.digits + string.ascii_letters + "+/")
LIKE_RANDOM = 0.9
#: Parts of names that are common in code.
IDENTIFIERS = """
abstract access account action address application argument array assert attribute authentication authorization
background boolean buffer button callback certificate channel character checksum class client collection column command
component config configuration connection constant constructor container content context controller convert counter
create credentials current database datetime default delete description destination development dictionary directory
document element encoding environment exception execute expected expression extension factory false field filename
filter format function generator handler header height identifier implementation import index information initialize
input instance integer interface internal iterator javascript language length library listener local location manager
message metadata method module namespace network notification number object operation option organization output
package parameter parent password path pattern permission position prefix private process production project property
protected protocol provider public query reference register repository request resource response result return schema
secret security selector sequence server service session setting signature source standard static statement status
storage stream string structure subscription suffix system template temporary timeout timestamp token transaction
transform type undefined update username utility validate value variable version visible warning width window wrapper
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ https://www. .com/ .org/ example localhost
"""


def novelty(text: str, start: int, end: int, identifiers: str = IDENTIFIERS) -> float:
    """Compressed bytes that text[start:end] adds to what surrounds it, per character."""
    around = f"{identifiers} {text[end:end + AROUND]} {text[max(0, start - AROUND):start]}".encode()
    primed = zstandard.ZstdCompressor(level=19, write_content_size=False, write_checksum=False, dict_data=(
        zstandard.ZstdCompressionDict(around, dict_type=zstandard.DICT_TYPE_RAWCONTENT)))
    return (len(primed.compress(text[start:end].encode())) - len(primed.compress(b""))) / (end - start)


@lru_cache(4096)
def random_novelty(alphabet: str, length: int) -> float:
    """Compressed bytes per character of a random string."""
    made = "".join(random.Random(length).choices(alphabet, k=length))
    return novelty(made, 0, length, "")


def incompressible(text: str, start: int, end: int, identifiers: str = IDENTIFIERS) -> bool:
    """Whether text[start:end] adds about as much to what surrounds it as a random string would."""
    added, used = novelty(text, start, end, identifiers), set(text[start:end]) - set("-_=")
    alphabet = next((a for a in ALPHABETS if used.issubset(a)), ALPHABETS[-1])
    return added >= NOVELTY or added >= LIKE_RANDOM * random_novelty(alphabet, end - start)


def near_telling_words(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the candidates that begin near a telling word, and of those on the lines right after."""
    reach = 0
    for word in TELLING.finditer(text):
        at = max(word.end(), reach)
        # The shortest candidate that begins near enough must fit in; the match then runs on to its real end.
        while found := CANDIDATE.search(text, at, word.end() + NEAR + SHORTEST):
            line = CANDIDATE.match(text, found.start())
            while line:
                yield line.span()
                at = reach = line.end()
                line = (gap := LINE_BREAK.match(text, at)) and CANDIDATE.match(text, gap.end())


def secret_spans(text: str, identifiers: str = IDENTIFIERS) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, by start and then kind; novel ones lie outside the others."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known, at, reach = sorted((a, b) for _, a, b in spans), 0, 0
    for begin, end in near_telling_words(text):  # in order, like the known spans
        while at < len(known) and known[at][0] < end:
            at, reach = at + 1, max(reach, known[at][1])
        if reach <= begin and incompressible(text, begin, end, identifiers):
            spans.append((NOVEL, begin, end))
    order = (*KNOWN, NOVEL)
    return sorted(spans, key=lambda s: (s[1], order.index(s[0])))


def find_secrets(docs: DataFrame, columns: list[str] | None = None, identifiers: str = IDENTIFIERS) -> DataFrame:
    """``docs`` with ``secrets``: the kind, start and end of every secret in ``text``.

    Positions count characters, the end is exclusive.  Null and empty texts have none.
    """
    return with_columns(docs, "secrets array<struct<kind: string, start: bigint, end: bigint>>", lambda text: (
        [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(text, identifiers)],), columns)
