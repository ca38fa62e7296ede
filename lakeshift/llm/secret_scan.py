"""Find credentials in texts, also inside URL, Unicode, base64 and compressed layers."""

from __future__ import annotations

import binascii
import bz2
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.textarrays import map_texts

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")  # greedy, so always a whole run
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
KINDS = ("assign", "access", "hex")

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_HEX_BYTES = bytes(0x78 if b in b"0123456789abcdef" else 0x20 for b in range(256))
_BASE64 = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"
_BASE64_BYTES = bytes(0x78 if b in _BASE64 else 0x20 for b in range(256))
_SHORTEST = 12  # "token=abcdef"; 16 characters in base64
_BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]++(?:[ \t\r]*+\n[ \t]*+[A-Za-z0-9+/_-]++)*+")
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
_BASE64_MORE = re.compile(r"[A-Za-z0-9+/_\s-]*", re.ASCII)
_URL_SAFE = str.maketrans("-_", "+/")
_READABLE = re.compile(rb"[\t\n\r\x20-\x7E]{%d}" % _SHORTEST)
_PACKED = re.compile(rb"\x1F\x8B\x08|\x78[\x01\x5E\x9C\xDA]|BZh[1-9](?:1AY&SY|\x17rE8P\x90)")
# An escape escaped again and again, such as %25252541, takes two steps, whatever its length.
_PERCENT = re.compile(r"%(?:25(?=25))*+([0-9A-Fa-f]{2})")
_UNICODE = re.compile(r"\\(?:(?:u005[Cc]|x5[Cc])(?=u005[Cc]|x5[Cc]))*+(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")


@dataclass
class Layer:
    """A text, where its parts stand in the layer around it, and what follows it if it is a piece of a stream.

    Secrets and encodings are plain ASCII, so decoded bytes are read as Latin-1: each
    byte is one character, and neither other bytes nor a cut can spoil a layer.
    """

    text: str
    within: Callable[[int, int], tuple[int, int]]
    depth: int
    more: Callable[[], Iterator[str]] | None = None
    around: Layer | None = None

    def place(self, start: int, end: int) -> tuple[int, int]:
        """Where a part of the text stands in the document."""
        layer: Layer | None = self
        while layer is not None:
            start, end = layer.within(start, end)
            layer = layer.around
        return start, end


def _matches(text: str, raw: bytes) -> Iterator[tuple[str, int, int]]:
    lower = raw.translate(_LOWER)
    if any(name in lower for name in _NAMES):
        yield from (("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6)
    if b"AKIA" in raw:
        yield from (("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20)
    if b"x" * 24 in raw.translate(_HEX_BYTES):
        yield from (("hex", *m.span()) for m in _HEX.finditer(text))


def _unescaped(layer: Layer, pattern: re.Pattern[str]) -> Layer:
    """The whole layer with each escape replaced by its character, which takes the escape's place."""
    ends = [m.end() for m in pattern.finditer(layer.text)]
    sizes = [m.end() - m.start() for m in pattern.finditer(layer.text)]
    at = [end - gone for end, gone in zip(ends, accumulate(size - 1 for size in sizes))]  # where text goes on after each

    def within(a: int, b: int) -> tuple[int, int]:
        i, j = bisect_right(at, a), bisect_right(at, b)
        return a + (ends[i - 1] - at[i - 1] if i else 0), b + (ends[j - 1] - at[j - 1] if j else 0)

    return Layer(pattern.sub(lambda m: chr(int(m[m.lastindex], 16)), layer.text), within, layer.depth + 1, around=layer)


def _bytes_of(run: str) -> bytes:
    run = run[: len(run) - (len(run) % 4 == 1)]
    return binascii.a2b_base64(run + "=" * (-len(run) % 4))


def _from_base64(layer: Layer, m: re.Match) -> Iterator[Layer]:
    """What a run of base64 lines holds, from whichever of its characters the encoded part begins."""
    lines = [(x.start(), x[0]) for x in _BASE64_LINE.finditer(layer.text, *m.span())]
    run = "".join(line for _, line in lines).translate(_URL_SAFE)
    first = [0, *accumulate(len(line) for _, line in lines)]

    def source(i: int) -> int:
        k = bisect_right(first, i) - 1
        return lines[k][0] + i - first[k]

    for skip in range(4):
        data = _bytes_of(run[skip:])
        if not (_READABLE.search(data) or _PACKED.search(data)):
            continue

        def within(a: int, b: int, skip: int = skip) -> tuple[int, int]:
            return source(skip + a * 4 // 3), source(min(len(run), skip - (-b * 4 // 3)) - 1) + 1

        def more(skip: int = skip) -> Iterator[str]:
            left = (len(run) - skip) % 4
            rest, known = run[len(run) - left :], max(0, left - 1)  # bytes of ``rest`` that ``data`` has already
            for part in layer.more():
                follows = _BASE64_MORE.match(part)[0]
                rest += "".join(follows.split()).translate(_URL_SAFE)
                whole = len(rest) // 4 * 4
                if whole:
                    yield _bytes_of(rest[:whole])[known:].decode("latin-1")
                    rest, known = rest[whole:], 0
                if len(follows) < len(part):
                    break
            yield _bytes_of(rest)[known:].decode("latin-1")

        is_open = layer.more is not None and m.end() == len(layer.text)
        yield Layer(data.decode("latin-1"), within, layer.depth + 1, more if is_open else None, layer)


def _unpacked(parts: Iterator[bytes], size: int, end: list[int]) -> Iterator[str]:
    """Decompress all members of a stream, ``size`` bytes at a time; ``end`` gets the bytes read once it is whole."""
    read, data, unpack, held, n = 0, b"", None, [], 0
    try:
        while True:
            if len(data) < (10 if unpack is None else 1) and getattr(unpack, "needs_input", True):
                data += (new := next(parts, b""))
                read += len(new)
                if not data:
                    break
            if unpack is None:
                if not _PACKED.match(data):
                    break
                unpack = bz2.BZ2Decompressor() if data[:1] == b"B" else zlib.decompressobj(47)
            new = unpack.decompress(data, size - n)
            data = unpack.unused_data if unpack.eof else getattr(unpack, "unconsumed_tail", b"")
            held.append(new)
            n += len(new)
            if unpack.eof:
                unpack, end[:] = None, [read - len(data)]
            if n >= size:
                yield b"".join(held).decode("latin-1")
                held, n = [], 0
    except (zlib.error, OSError, ValueError):
        pass  # what came before the damage counts
    if n:
        yield b"".join(held).decode("latin-1")


def _from_packed(layer: Layer, raw: bytes, size: int) -> Iterator[Layer]:
    """The compressed parts of a layer in overlapping pieces; no byte of them has a place of its own."""
    at = 0
    while m := _PACKED.search(raw, at):
        span, end, tail = layer.place(m.start(), len(raw)), [], ""

        def parts(start: int = m.start()) -> Iterator[bytes]:
            yield raw[start:]
            if layer.more is not None:
                yield from (part.encode("latin-1") for part in layer.more() if part)

        for k, new in enumerate(_unpacked(parts(), size, end)):
            text = tail + new
            yield Layer(text, lambda a, b, span=span: span, layer.depth,
                        lambda k=k, parts=parts: islice(_unpacked(parts(), size, []), k + 1, None))
            tail = text[-max(1024, size // 16) :]
        at = m.start() + end[0] if end else m.start() + 1


def _decoded(layer: Layer, raw: bytes, size: int) -> Iterator[Layer]:
    for mark, pattern in ((b"%", _PERCENT), (b"\\", _UNICODE)):
        if mark in raw and pattern.search(layer.text):
            yield _unescaped(layer, pattern)
    if b"x" * 16 in b"".join(map(bytes.strip, raw.split(b"\n"))).translate(_BASE64_BYTES):
        for m in _BASE64_RUN.finditer(layer.text):
            if m.end() - m.start() >= 16:
                yield from _from_base64(layer, m)
    if layer.depth and _PACKED.search(data := layer.text.encode("latin-1", "replace")):
        yield from _from_packed(layer, data, size)


def find_secrets(text: str | None, piece: int = 16 << 20) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, depth) of each secret, by start and kind; depth 0 is the text itself.

    Layers are unwrapped until no new one appears; a layer seen before isn't scanned
    again, so encodings that decode to themselves end.  A secret found at several depths
    of one place is listed once, at the least.
    """
    work, seen = [iter([Layer(text or "", lambda a, b: (a, b), 0)])], set()
    found: dict[tuple[str, int, int], int] = {}
    while work:  # one layer of each depth is held at a time
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        raw = layer.text.encode("utf-8", "replace")
        key = (xxhash.xxh3_128_digest(raw), layer.place(0, len(layer.text))) if raw else None
        if key is None or key in seen:
            continue
        seen.add(key)
        for kind, a, b in _matches(layer.text, raw):
            place = (kind, *layer.place(a, b))
            found[place] = min(layer.depth, found.get(place, layer.depth))
        work.append(_decoded(layer, raw, piece))
    return sorted(((*place, depth) for place, depth in found.items()), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def scan_secrets(docs: DataFrame, piece: int = 16 << 20) -> DataFrame:
    """Secrets of each text: assigned passwords and keys, access key ids and long hexadecimal keys.

    Looks into percent-encoded, Unicode-escaped, base64 and compressed (gzip, zlib, bzip2)
    parts, nested in any order.  A compressed part is read to its end in overlapping pieces of
    ``piece`` bytes, so one made to fill memory doesn't.  A null or empty text has no secrets.

    Returns ``doc_id`` and ``secrets``: kind, start, end (code points, end exclusive) and depth.
    """
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int32())]

    def scan(part: pa.RecordBatch) -> list[pa.Array]:
        found = [[dict(zip(("kind", "start", "end", "depth"), x)) for x in find_secrets(text, piece)]
                 for text in part.column("text").to_pylist()]
        return [pa.array(found, pa.list_(pa.struct(fields)))]

    return map_texts(docs, "secrets array<struct<kind:string,start:bigint,end:bigint,depth:int>>", scan)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind in the plain text, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    plain = F.filter("secrets", lambda s: s["depth"] == 0)

    def listed(secrets: Column | str) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"))
