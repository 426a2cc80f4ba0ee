"""Per-file conversion step: extract the text, rectangles and images on each page of a simple PDF.

This is not a general PDF library. It supports unencrypted files with a plain cross-reference
table, uncompressed or Flate streams and Windows-1252 text, and rejects other files with a reason.
As with any other converter, cell matching, reading order and rendering happen downstream.
"""

import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple


class UnreadablePdf(ValueError):
    """Raised when a file cannot be converted. The message gives the reason."""


class Frame(NamedTuple):
    """A translation and scale that map the current coordinate system to page coordinates."""

    left: float = 0.0
    bottom: float = 0.0
    width: float = 1.0
    height: float = 1.0

    def place(self, x: float, y: float) -> tuple[float, float]:
        """Map a point to page coordinates, rounding so shared corners match despite float error."""
        return round(self.left + x * self.width, 9), round(
            self.bottom + y * self.height, 9
        )

    def nest(self, matrix: bytes) -> "Frame":
        scale_x, shear_y, shear_x, scale_y, x, y = map(float, matrix.split())
        if shear_y or shear_x:
            raise UnreadablePdf("rotated or slanted content is not supported")
        return Frame(*self.place(x, y), self.width * scale_x, self.height * scale_y)


class Drawing(NamedTuple):
    """A page's elements in drawing order, positioned in points from the lower left corner."""

    texts: list[tuple[float, float, float, str]]
    """`(x, y, font size, text)` of each text object."""
    rectangles: list[tuple[float, float, float, float]]
    """`(left, bottom, right, top)`."""
    pictures: list[tuple[bytes, Frame]]
    """The name of each image or form that is placed, and where."""


class ScannedImage(NamedTuple):
    """An image on a page without text, positioned in points from the top left corner."""

    page: int
    page_height: float
    left: float
    top: float
    width: float
    height: float
    read_image: Callable[[], tuple[int, int, int, bytes]]
    """Return `(width, height, bits per component, pixel rows)`. Errors affect only this image."""


MAX_STREAM_BYTES = 512 * 1024 * 1024
_OBJECT = re.compile(rb"\s*(\d+)\s+\d+\s+obj(.*?)(endobj|stream\r?\n)", re.S)
_STRING_PREFIX = rb"\((?:[^()\\]++|\\.)*+"
_STRING = re.compile(_STRING_PREFIX + rb"\)|<[\dA-Fa-f\s]*+>", re.S)
_NESTED_STRING_START = re.compile(_STRING_PREFIX + rb"\(", re.S)
_MARK_OUTSIDE = re.compile(rb"\(|%[^\r\n]*")
_MARK_INSIDE = re.compile(rb"[()]|\\.", re.S)
_OPERAND = rb"""[^A-Za-z'"(</%]++|/[^\s/(<\[]*+|""" + _STRING.pattern + b"|<<"
# Comments, unexpected bytes and end of input count as operators, so every byte is matched once.
_OPERATOR = rb"""[A-Za-z'"][A-Za-z*]*+|%[^\r\n]*+|.|\Z"""
_OPERATION = re.compile(b"((?:%s)*+)(%s)" % (_OPERAND, _OPERATOR), re.S)
_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.S)
# Backslash escape sequences. An unrecognized escaped byte decodes to itself.
_ESCAPE_MAP = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}
_ESCAPE_MAP |= {b"\n": b"", b"\r": b"", b"\r\n": b""}


class PdfFile:
    """A reader that looks up a PDF's objects through its cross-reference table.

    A stream that decompresses to more than `max_stream_bytes` raises `UnreadablePdf`.
    """

    def __init__(self, content: bytes, max_stream_bytes: int = MAX_STREAM_BYTES):
        self._max_stream_bytes = max_stream_bytes
        if not content.startswith(b"%PDF-"):
            raise UnreadablePdf("not a PDF" if content else "the file is empty")
        startxref = re.search(rb"startxref\s+(\d+)\s+%%EOF\Z", content.rstrip()[-64:])
        if not startxref:
            raise UnreadablePdf("the file is cut off")
        xref_table, _, self._trailer = content[int(startxref[1]) :].partition(
            b"trailer"
        )
        if not xref_table.startswith(b"xref") or b"/Prev" in self._trailer:
            raise UnreadablePdf(
                "the cross-reference table is damaged or of an unsupported kind"
            )
        if b"/Encrypt" in self._trailer:
            raise UnreadablePdf("the file is encrypted")
        self._content = content
        self._offsets = {}
        object_number = 0
        for first_field, entry_type in re.findall(rb"(\d+) +\d+ *([fn]?)", xref_table):
            if entry_type == b"n":
                self._offsets[object_number] = int(first_field)
            object_number = object_number + 1 if entry_type else int(first_field)
        objects = (_OBJECT.match(content, offset) for offset in self._offsets.values())
        if b"/Type0" in content and any(obj and b"/Type0" in obj[2] for obj in objects):
            raise UnreadablePdf("composite fonts are not supported")

    def pages(self) -> Iterator[bytes]:
        """Yield each page's dictionary in page tree order."""
        roots = [
            self.entry(root)[0] for root in parse_references(self._trailer, b"Root")
        ]
        stack = parse_references(b"".join(roots), b"Pages")
        visited = set()
        while stack:
            object_number = stack.pop()
            node = self.entry(object_number)[0]
            if b"/Kids" not in node:
                yield node
            elif object_number in visited:
                raise UnreadablePdf("the page tree has a cycle")
            visited.add(object_number)
            stack += reversed(parse_references(node, b"Kids"))

    def instructions(self, page: bytes) -> bytes:
        return b"\n".join(
            self.entry(ref)[1] for ref in parse_references(page, b"Contents")
        )

    def entry(self, object_number: int) -> tuple[bytes, bytes]:
        """Return an object's dictionary and its decoded stream (empty if it has none)."""
        obj = _OBJECT.match(self._content, self._offsets.get(object_number, 0))
        if not obj or int(obj[1]) != object_number:
            raise UnreadablePdf(f"object {object_number} is missing")
        header = obj[2]
        if obj[3] == b"endobj":
            return header, b""
        length_refs = parse_references(header, b"Length")
        length_match = re.search(rb"/Length\s+(\d+)", header)
        end = obj.end() + int(
            self.entry(length_refs[0])[0] if length_refs else length_match[1]
        )
        if not self._content[end : end + 12].lstrip().startswith(b"endstream"):
            raise UnreadablePdf(
                f"the stream of object {object_number} has a wrong length"
            )
        data = self._content[obj.end() : end]
        if b"/Filter" not in header:
            return header, data
        if not re.search(rb"/Filter\s*(/FlateDecode|\[\s*/FlateDecode\s*\])", header):
            raise UnreadablePdf(
                f"the stream of object {object_number} has an unsupported filter"
            )
        decompressor = zlib.decompressobj()
        data = decompressor.decompress(data, self._max_stream_bytes)
        if not decompressor.eof:
            raise UnreadablePdf(
                f"the stream of object {object_number} is cut off or too large"
            )
        return header, data


def parse_references(dictionary: bytes, key: bytes) -> list[int]:
    """Return the object numbers that `key` refers to, as a single reference or an array."""
    value = re.search(
        rb"/%s\b\s*(\[[^\]]*\]|\d+\s+\d+\s+R)" % re.escape(key), dictionary
    )
    return (
        [int(number) for number in re.findall(rb"(\d+)\s+\d+\s+R", value[1])]
        if value
        else []
    )


def read_drawings(
    content: bytes, max_stream_bytes: int = MAX_STREAM_BYTES
) -> list[Drawing]:
    """Parse a PDF into one `Drawing` per page."""
    file = PdfFile(content, max_stream_bytes)
    return [_parse_content_stream(file.instructions(page)) for page in file.pages()]


def read_scans(
    content: bytes, max_stream_bytes: int = MAX_STREAM_BYTES
) -> Iterator[ScannedImage]:
    """Yield the images on pages that contain no text."""
    file = PdfFile(content, max_stream_bytes)
    for page_number, page in enumerate(file.pages(), start=1):
        drawing = _parse_content_stream(file.instructions(page))
        if any(text for *_, text in drawing.texts):
            continue
        media_box = re.search(rb"/MediaBox\s*\[(?:\s*\S+){3}\s+([\d.]+)", page)
        for name, frame in drawing.pictures:
            upper_edge = frame.bottom + frame.height
            page_height = float(media_box[1]) if media_box else upper_edge
            bbox = frame.left, page_height - upper_edge, frame.width, frame.height
            yield ScannedImage(
                page_number, page_height, *bbox, partial(_read_image, file, page, name)
            )


def _read_image(file: PdfFile, page: bytes, name: bytes) -> tuple[int, int, int, bytes]:
    if not (object_numbers := parse_references(page, name)):
        raise UnreadablePdf("the image is not among the page's own resources")
    header, pixels = file.entry(object_numbers[0])
    keys = (b"Width", b"Height", b"BitsPerComponent")
    return *(int(re.search(rb"/%s\s+(\d+)" % key, header)[1]) for key in keys), pixels


def _escape_nested_parentheses(content_stream: bytes) -> bytes:
    """Escape parentheses inside string literals, at any nesting depth."""
    if not _NESTED_STRING_START.search(content_stream):
        return content_stream
    offsets, depth, pos = [0], 0, 0
    while token := (_MARK_INSIDE if depth else _MARK_OUTSIDE).search(
        content_stream, pos
    ):
        depth_delta = (token[0] == b"(") - (token[0] == b")")
        if depth_delta and depth and depth + depth_delta:
            offsets.append(token.start())
        depth, pos = depth + depth_delta, token.end()
    return b"\\".join(
        content_stream[start:end] for start, end in pairwise([*offsets, None])
    )


def _parse_content_stream(content_stream: bytes) -> Drawing:
    page, frames = Drawing([], [], []), [Frame()]
    font_size = leading = x = y = 0.0
    text_frame, text_start, text_parts = frames[0], None, None

    def get_text_state() -> tuple[float, float, float]:
        return *text_frame.place(x, y), abs(font_size * text_frame.height)

    for operands, operator in _OPERATION.findall(
        _escape_nested_parentheses(content_stream)
    ):
        match operator:
            case b"BT":
                text_frame, x, y, text_start, text_parts = (
                    frames[-1],
                    0.0,
                    0.0,
                    None,
                    [],
                )
            case b"Tf":
                font_size = float(operands.split()[-1])
            case b"Td" | b"TD":
                dx, dy = map(float, operands.split())
                x, y = x + dx, y + dy
            case b"Tj" | b"TJ" | b"'" | b'"':
                y -= leading if len(operator) == 1 else 0
                text_start = text_start or get_text_state()
                text_parts.append(
                    "".join(map(_decode_string, _STRING.findall(operands)))
                )
            case b"ET":
                page.texts.append(
                    (*(text_start or get_text_state()), " ".join(text_parts))
                )
                text_parts = None
            case b"re":
                left, bottom, width, height = map(float, operands.split())
                x0, y0 = frames[-1].place(left, bottom)
                x1, y1 = frames[-1].place(left + width, bottom + height)
                page.rectangles.append(
                    (min(x0, x1), min(y0, y1), max(x0, x1), max(y0, y1))
                )
            case b"TL":
                leading = float(operands)
            case b"T*":
                y -= leading
            case b"Tm":
                text_frame, x, y = frames[-1].nest(operands), 0.0, 0.0
            case b"cm":
                frames[-1] = frames[-1].nest(operands)
            case b"q":
                frames.append(frames[-1])
            case b"Q":
                frames = frames[:-1] or frames
            case b"Do":
                page.pictures.append((operands.strip().removeprefix(b"/"), frames[-1]))
            case b"BI":
                page.pictures.append((operator, frames[-1]))
            case b"(" | b"<":
                raise UnreadablePdf("a string is not closed")
    if text_parts is not None:
        raise UnreadablePdf("a text object is not closed")
    return page


def _decode_string(string: bytes) -> str:
    body = string[1:-1]
    if string.startswith(b"<"):
        digits = b"".join(body.split()).decode()
        body = bytes.fromhex(digits + "0" * (len(digits) % 2))
    elif b"\\" in body:
        body = _ESCAPE.sub(_unescape, body)
    return body.decode("cp1252", errors="replace")


def _unescape(escape: re.Match) -> bytes:
    code = escape[1]
    return (
        bytes([int(code, 8) & 0xFF])
        if code[0] in b"01234567"
        else _ESCAPE_MAP.get(code, code)
    )
