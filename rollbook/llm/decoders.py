"""Decoders that each remove one layer of encoding from the encoded parts of a text.

Decoded bytes are stored as Latin-1 text, one character per byte, which keeps offsets exact and ASCII unchanged.
Layers are generated lazily and contain only the words around their escapes, or one chunk of a compressed stream.
"""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import zstandard

from rollbook.llm.disguises import homoglyphs
from rollbook.llm.offsets import Rewrite, TextView

# Compressed streams are scanned in overlapping chunks.
CHUNK_BYTES = 2**22
OVERLAP_BYTES = 2**20

_PERCENT_ESCAPE = re.compile(r"%((?:25)*[0-9A-Fa-f]{2})")
_FORM_SPACES = re.compile(r"(?<=%3[ADad])\++|(?<!\+)\++(?=%3[ADad])")
_BACKSLASH_ESCAPE = re.compile(
    r"""\\(?:(x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|u\{[0-9A-Fa-f]{1,5}\})|(["'/\\]))"""
)
_CHARACTER_REFERENCE = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp(?:;amp)*|apos|colon|equals|lowbar|quot);"
)
_UTF16_TEXT = re.compile(r"(?:[ -~]\x00){8,}+")
# The rest of a token plus up to two more on the same line. A secret spans at most a name, a separator and a value.
_CONTEXT_TOKENS = re.compile(r"[^ \n]*+(?: ++[^ \n]*+){0,2}+")

# The shortest secret is 12 bytes, which encode to 16 base64 characters or 24 hex digits.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,}+)={0,2}")
_WRAPPED_BASE64 = re.compile(
    r"\n(?:(?<=[A-Za-z0-9+/]{60}\n)|(?<=[A-Za-z0-9+/]{60}\r\n))(?=[A-Za-z0-9+/])"
)
_HEX = re.compile(r"[0-9A-Fa-f]{24,}")
_PRINTABLE_RUN = re.compile(r"[\x00 -~]{12}")

# Magic bytes of gzip, zlib, bzip2, xz and Zstandard streams.
_COMPRESSION_MAGIC = re.compile(
    r"(?P<deflate>\x1f\x8b\x08|x[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\(\xb5/\xfd)"
)
_MAX_WINDOW_BYTES = 2**27
_DECOMPRESSORS = {
    "deflate": lambda _: zlib.decompressobj(zlib.MAX_WBITS | 32),
    "bzip2": lambda _: bz2.BZ2Decompressor(),
    "xz": lambda window: lzma.LZMADecompressor(memlimit=window),
    "zstd": lambda window: zstandard.ZstdDecompressor(
        max_window_size=window
    ).decompressobj(),
}
_LARGEST_WINDOW_BYTES = 2**31
_STEP_BYTES = 64


class DecodedLayer(NamedTuple):
    """A decoder's output, with ``times`` giving the number of nested encodings removed.

    ``cut`` marks a chunk that continues in another layer. ``unread`` marks a stream that could not be read to the end
    within the memory limit, and ``unfinished`` marks a long stream that extends past the end of the enclosing text.
    """

    view: TextView
    times: int = 1
    cut: bool = False
    unread: bool = False
    unfinished: bool = False


def percent_escapes(view: TextView) -> Iterator[DecodedLayer]:
    """Decode percent escapes such as ``%3D``, and form-encoded spaces (``+``) next to an escaped ``=`` or ``:``.

    ``%25253D`` is ``=`` encoded three times. The layers shared by all escapes in a window are removed in one pass.
    """
    escapes = (
        Rewrite(*match.span(), match[1])
        for match in _PERCENT_ESCAPE.finditer(view.text)
    )
    for start, end, window_escapes in _find_rescan_windows(view.text, escapes):
        n_digits = min(len(escape.text) for escape in window_escapes)
        rewrites = [
            Rewrite(
                pos, pos + 1 + n_digits, chr(int(code[n_digits - 2 : n_digits], 16))
            )
            for pos, _, code, _ in window_escapes
        ]
        rewrites += [
            Rewrite(*match.span(), " ")
            for match in _FORM_SPACES.finditer(view.text, start, end)
        ]
        yield DecodedLayer(
            _rewrite_window(view, start, end, sorted(rewrites)), n_digits // 2
        )


def unicode_escapes(view: TextView) -> Iterator[DecodedLayer]:
    """Decode backslash escapes, character references and UTF-16, and normalize homoglyphs and invisible characters."""
    text = view.text
    escapes = (
        Rewrite(*match.span(), match[2] or chr(int(match[1][1:].strip("{}"), 16)))
        for match in _BACKSLASH_ESCAPE.finditer(text)
    )
    references = (
        Rewrite(
            *match.span(),
            "&" if match[0].startswith("&amp;") else html.unescape(match[0]),
        )
        for match in _CHARACTER_REFERENCE.finditer(text)
    )
    for window in _find_rescan_windows(
        text, sorted([*escapes, *references, *homoglyphs(text)])
    ):
        yield DecodedLayer(_rewrite_window(view, *window))
    for match in _UTF16_TEXT.finditer(text) if "\x00" in text else ():
        yield DecodedLayer(view.excerpt(Rewrite(*match.span(), match[0][::2], (1, 2))))


def base64_and_hex(view: TextView) -> Iterator[DecodedLayer]:
    """Decode base64 and hex runs that contain printable text or a compressed stream.

    Base64 may be standard or URL-safe, and may be line-wrapped. A run can start with unrelated characters, such as
    part of a path, so every alignment is tried.
    """
    line_breaks = (match.span() for match in _WRAPPED_BASE64.finditer(view.text))
    view = view.rewritten(
        Rewrite(start - (view.text[start - 1] == "\r"), end, "")
        for start, end in line_breaks
    )
    for match in _BASE64.finditer(view.text):
        encoded = match[1]
        if encoded.isalpha() and encoded[1:].islower():
            continue
        candidates = [
            Rewrite(
                match.start() + offset,
                match.end(),
                _decode_base64(encoded[offset:]),
                (3, 4),
            )
            for offset in range(4)
        ]
        for hex_match in _HEX.finditer(view.text, *match.span()):
            content = bytes.fromhex(hex_match[0][: len(hex_match[0]) // 2 * 2]).decode(
                "latin-1"
            )
            candidates.append(Rewrite(*hex_match.span(), content, (1, 2)))
        for candidate in candidates:
            if _PRINTABLE_RUN.search(candidate.text) or _COMPRESSION_MAGIC.search(
                candidate.text
            ):
                yield DecodedLayer(view.excerpt(candidate))


def compressed_streams(view: TextView) -> Iterator[DecodedLayer]:
    """Decompress each stream up to its first corrupt byte. All output offsets map back to the stream's full span."""
    stream_end = 0
    for match in () if view.parent is None else _COMPRESSION_MAGIC.finditer(view.text):
        if (
            match.start() >= stream_end
            and (
                stream := _CompressedStream(match.lastgroup, view.text, match.start())
            ).measure()
        ):
            stream_end, buffer = stream.end, bytearray()

            def build_layer(content: bytes, **flags: bool) -> DecodedLayer:
                return DecodedLayer(
                    view.excerpt(
                        Rewrite(stream.start, stream_end, content.decode("latin-1"))
                    ),
                    **flags,
                )

            for output in stream.outputs():
                buffer += output
                while len(buffer) > CHUNK_BYTES:
                    yield build_layer(buffer[:CHUNK_BYTES], cut=True)
                    del buffer[: CHUNK_BYTES - OVERLAP_BYTES]
            is_long = 8 * (stream.end - stream.start) > OVERLAP_BYTES
            yield build_layer(
                buffer or b" ",
                unread=stream.lacks_memory,
                unfinished=is_long and stream.ran_out,
            )


DECODERS: dict[str, Callable[[TextView], Iterator[DecodedLayer]]] = {
    "url": percent_escapes,
    "unicode": unicode_escapes,
    "base64": base64_and_hex,
    "compressed": compressed_streams,
}


def _find_rescan_windows(
    text: str, rewrites: Iterable[Rewrite]
) -> Iterator[tuple[int, int, list[Rewrite]]]:
    """Yield ``(start, end, rewrites)`` for each range where rewrites could reveal a secret. Only these need a rescan."""
    start = end = word_end = 0
    window_rewrites: list[Rewrite] = []
    for rewrite in rewrites:
        if rewrite.start >= end:
            context_start = (
                rewrite.start
                - _CONTEXT_TOKENS.match(text[end : rewrite.start][::-1]).end()
            )
            if context_start > end and window_rewrites:
                yield start, end, window_rewrites
            if context_start > end or not window_rewrites:
                start, window_rewrites = context_start, []
        if rewrite.end > word_end:
            end = _CONTEXT_TOKENS.match(text, rewrite.end).end()
            word_end = text.find(" ", rewrite.end, end) % (end + 1)
        window_rewrites.append(rewrite)
    if window_rewrites:
        yield start, end, window_rewrites


def _rewrite_window(
    view: TextView, start: int, end: int, rewrites: Iterable[Rewrite]
) -> TextView:
    window = view.excerpt(Rewrite(start, end, view.text[start:end], (1, 1)))
    return window.rewritten(
        Rewrite(rewrite.start - start, rewrite.end - start, rewrite.text)
        for rewrite in rewrites
    )


def _decode_base64(encoded: str) -> str:
    trimmed = encoded[:-1] if len(encoded) % 4 == 1 else encoded
    return base64.urlsafe_b64decode(trimmed + "=" * (-len(trimmed) % 4)).decode(
        "latin-1"
    )


class _CompressedStream:
    """A compressed stream embedded in a text, decompressed in small input chunks to bound the output of each step."""

    def __init__(self, kind: str, text: str, start: int):
        self._kind = kind
        self._text = text
        self._window = _MAX_WINDOW_BYTES
        self._damaged_at = len(text)
        self.start = self.end = start
        self.lacks_memory = self.ran_out = False

    def measure(self) -> bool:
        """Find the stream's ``end`` and decompression settings, and return whether there is anything to scan or report.

        A failed chunk produces no output, so a corrupt stream is retried, byte by byte from that chunk on. A stream
        that declares an oversized window is retried with a higher limit, since a window only uses memory as it fills.
        """
        while True:
            previous_settings = self._window, self._damaged_at
            output_size = sum(map(len, self.outputs()))
            self._window = _LARGEST_WINDOW_BYTES if self.lacks_memory else self._window
            if previous_settings == (self._window, self._damaged_at):
                return output_size > 0 or self.lacks_memory

    def outputs(self) -> Iterator[bytes]:
        decompressor = _DECOMPRESSORS[self._kind](self._window)
        output_size = 0
        self.end, self.lacks_memory, self.ran_out = self.start, False, False
        while self.end < len(self._text):
            chunk = self._text[
                self.end : self.end
                + (_STEP_BYTES if self.end < self._damaged_at else 1)
            ]
            self.end += len(chunk)
            try:
                for output in _decompress_chunks(
                    decompressor, chunk.encode("latin-1", "replace")
                ):
                    output_size += len(output)
                    yield output
            except (
                zlib.error,
                OSError,
                MemoryError,
                lzma.LZMAError,
                zstandard.ZstdError,
            ) as error:
                self.lacks_memory = "memory" in repr(error).lower()
                if not self.lacks_memory:
                    self._damaged_at = min(self._damaged_at, self.end - len(chunk))
                    return
            if self.lacks_memory or min(output_size, self._window) > _MAX_WINDOW_BYTES:
                self.end, self.lacks_memory = len(self._text), True
                return
            if decompressor.eof:
                self.end -= len(decompressor.unused_data)
                return
        self.ran_out = True


def _decompress_chunks(decompressor, data: bytes) -> Iterator[bytes]:
    if not hasattr(decompressor, "needs_input"):
        yield decompressor.decompress(data)
        return
    yield decompressor.decompress(data, OVERLAP_BYTES)
    while not (decompressor.needs_input or decompressor.eof):
        yield decompressor.decompress(b"", OVERLAP_BYTES)
