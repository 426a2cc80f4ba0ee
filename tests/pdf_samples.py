"""A minimal PDF writer and synthetic valid and invalid sample files for tests."""

import zlib


def text(x: float, y: float, *lines: str, size: int = 10) -> bytes:
    def encode_line(line: str) -> bytes:
        escaped = line.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
        return b"(%s) Tj" % escaped.encode("cp1252")

    return (
        f"BT /F1 {size} Tf 12 TL {x} {y} Td ".encode()
        + b" T* ".join(map(encode_line, lines))
        + b" ET"
    )


def table(
    left: float, top: float, rows: list[list[str | None]], ruled: bool = True
) -> list[bytes]:
    """Return drawing operations for 100.1 x 18 pt cells. None omits a cell; '' leaves it empty."""
    operations = []
    for row_number, row in enumerate(rows, start=1):
        for column_index, cell in enumerate(row):
            x = round(left + 100.1 * column_index, 1)
            y = top - 18 * row_number
            if ruled and cell is not None:
                operations.append(f"{x} {y} 100.1 18 re S".encode())
            if cell:
                operations.append(text(x + 4, y + 5, cell, size=9))
    return operations


def pdf(*pages: list[bytes], compress: bool = False, trailer: bytes = b"") -> bytes:
    """Build a PDF with objects stored in reverse, so page order must come from the page tree."""
    page_refs = b" ".join(b"%d 0 R" % (3 + 2 * i) for i in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%s] >>" % page_refs,
    ]
    for operations in pages:
        data = (
            zlib.compress(b"\n".join(operations))
            if compress
            else b"\n".join(operations)
        )
        header = b"/Length %d%s" % (
            len(data),
            b" /Filter /FlateDecode" if compress else b"",
        )
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(b"<< %s >>\nstream\n%s\nendstream" % (header, data))
    return assemble_pdf(objects, trailer)


def assemble_pdf(objects: list[bytes], trailer: bytes = b"") -> bytes:
    content, offsets = b"%PDF-1.4\n", {}
    for number, body in reversed(list(enumerate(objects, start=1))):
        offsets[number] = len(content)
        content += b"%d 0 obj\n%s\nendobj\n" % (number, body)
    entries = b"".join(
        b"%010d 00000 n \n" % offsets[number] for number in sorted(offsets)
    )
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n%s" % (len(objects) + 1, entries)
    trailer_section = b"trailer\n<< /Root 1 0 R %s>>\nstartxref\n%d\n%%%%EOF\n" % (
        trailer,
        len(content),
    )
    return content + xref_table + trailer_section


FINANCIAL_TABLE = [
    [" A|rea\\", "EXPENDITURES", "Profits", "profits"],
    ["Fuel", "1,234.10", "n/a", "9"],
    ["Rent", "-0.2", None, "9"],
    ["TOTAL", "1,233.90", "5", ""],
]
REPORT_PAGES = (
    [
        *reversed(table(56, 700, FINANCIAL_TABLE)),
        text(70, 600, "• Café (ET) \\ /Encrypt endstream"),
        text(56, 780, "Annual", "report", size=18),
        text(56, 740, "• Costs", size=14),
        *table(56, 700, [[""]]),
    ],
    [],
    [*table(300, 500, [["Profits"], ["0.1"], ["0.2"]]), *table(56, 500, [["Notes"]])],
)
REPORT_PDF = pdf(*REPORT_PAGES)
LETTER_PDF = pdf([text(56, 700, " Just text ")])

SAMPLE_FILES = {
    "report.v2.pdf": REPORT_PDF,
    "Relatório 100% [a]#?.PDF": pdf(*REPORT_PAGES, compress=True),
    ".letter": LETTER_PDF,
    "_letter.pdf.gz": LETTER_PDF,
    "archive/old.pdf": REPORT_PDF,
    "empty.pdf": b"",
    "also empty": b"",
    "page.html": b"<html>Please sign in.</html>",
    "cut.pdf": REPORT_PDF[:400],
    "shifted.pdf": REPORT_PDF.replace(b"Annual", b"Annual and more"),
    "locked.pdf": pdf([text(56, 700, "Secret")], trailer=b"/Encrypt 9 0 R "),
    "picture.pdf": pdf([b"q 595 0 0 842 0 0 cm /Im1 Do Q"]),
}
