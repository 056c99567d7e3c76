"""Tests for workbook decoding. The files are built by hand, and the corrupt ones are synthetic."""

import io
import struct
from zipfile import ZipFile

import pytest

from tests.support import assert_rows_equal, rows
from tidewell.cli import main
from tidewell.sources.tables import table_path


def build_zip_archive(parts):
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, data in parts.items():
            archive.writestr(f"xl/{name}", data)
    return buffer.getvalue()


def xlsx(sheet_data, properties=""):
    main_namespace = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    return build_zip_archive(
        {
            "workbook.xml": f'<workbook {main_namespace} xmlns:r="urn:r">{properties}<sheets>'
            '<sheet name="Oil &amp; Gas" sheetId="7" r:id="b"/><sheet name="Blank" r:id="a"/></sheets></workbook>',
            "_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="blank.xml"/>'
            '<Relationship Id="b" Target="/xl/worksheets/data.xml"/></Relationships>',
            "sharedStrings.xml": f"<sst {main_namespace}><si><t> a_x000D_ </t></si>"
            "<si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>reading aid</t></rPh></si></sst>",
            "styles.xml": f'<styleSheet {main_namespace}><numFmts><numFmt numFmtId="164" formatCode="mmm\\-yy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
            '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
            '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
            "worksheets/data.xml": f"<worksheet {main_namespace}><sheetData>{sheet_data}</sheetData></worksheet>",
            "blank.xml": "<worksheet/>",
        }
    )


def assert_cells(result, expected):
    assert_rows_equal(result.files.select("problem"), [(None,)])
    assert_rows_equal(result.workbooks.cells.drop("sheet_id"), expected)


def build_compound_file(stream):
    """Build an OLE2 compound file: the FAT in sector 0, the directory in 1, the mini FAT in 2, then the stream."""

    def pack_allocation_table(*sector_ids):
        return struct.pack(f"<{len(sector_ids)}i", *sector_ids).ljust(512, b"\xff")

    def pack_directory_entry(name, start_sector):
        return name.encode("utf-16-le").ljust(116, b"\0") + struct.pack(
            "<iQ", start_sector, len(stream)
        )

    use_mini_stream = len(stream) < 4096
    num_sectors = len(stream) // 512 + 1
    header_fields = struct.pack(
        "<16x5H6x9i", 0x3E, 3, 0xFFFE, 9, 6, 0, 1, 1, 0, 4096, 2, 1, -2, 0
    )
    return b"".join(
        [
            (
                bytes.fromhex("d0cf11e0a1b11ae1")
                + header_fields
                + pack_allocation_table(0)
            )[:512],
            pack_allocation_table(-3, -2, -2, *range(4, 3 + num_sectors), -2),
            (
                pack_directory_entry("Root Entry", 3)
                + pack_directory_entry("Workbook", 0 if use_mini_stream else 3)
            ).ljust(512, b"\0"),
            (
                pack_allocation_table(*range(1, len(stream) // 64 + 1), -2)
                if use_mini_stream
                else pack_allocation_table()
            ),
            stream.ljust(num_sectors * 512, b"\0"),
        ]
    )


def xls(padding=0, extra_records=b""):
    def pack_record(record_type, body=b""):
        return struct.pack("<HH", record_type, len(body)) + body

    def pack_cell(record_type, col_no, body, style=0):
        return pack_record(record_type, struct.pack("<HHH", 3, col_no, style) + body)

    bof = pack_record(0x0809, b"\x00\x06" + bytes(14))
    eof = pack_record(0x000A)
    shared_strings = pack_record(0x00FC, struct.pack("<IIHBH", 2, 2, 4, 8, 1) + b"ab")
    shared_strings += pack_record(
        0x003C, b"\x01" + "€ж".encode("utf-16-le") + bytes(2)
    ) + pack_record(0x003C, bytes(2) + b"\x01\x00\x00\xe9")
    styles = (
        pack_record(0x041E, struct.pack("<HHB", 164, 3, 0) + b"d/m")
        + pack_record(0x00E0, bytes(4))
        + pack_record(0x00E0, b"\0\0\xa4\0")
    )
    workbook_globals = bof + extra_records + styles + shared_strings
    cells = [
        pack_cell(0x00FD, 0, struct.pack("<I", 0)),
        pack_cell(0x00FD, 1, struct.pack("<I", 1)),
        pack_cell(0x0203, 2, struct.pack("<d", 45292), style=1),
        bof + pack_cell(0x0203, 99, bytes(8)) + eof,
        pack_cell(0x00BD, 3, struct.pack("<iHiH", 5 << 2 | 2, 0, 150 << 2 | 3, 4)),
        pack_cell(0x0006, 5, bytes(6) + b"\xff\xff")
        + pack_record(0x0207, b"\x03\x00\x00sum"),
        pack_cell(0x0006, 6, struct.pack("<d", 0.5)),
        pack_cell(0x0205, 7, b"\x2a\x01"),
        pack_cell(0x027E, 8, struct.pack("<i", 9 << 2 | 2)),
    ]
    sheet_record = pack_record(
        0x0085, struct.pack("<IHBB", len(workbook_globals) + 20, 0, 4, 0) + b"Data"
    )
    return build_compound_file(
        workbook_globals
        + sheet_record
        + eof
        + bof
        + b"".join(cells)
        + eof
        + bytes(padding)
    )


def test_saved_report_lists_all_unreadable_workbooks(spark, tmp_path):
    (tmp_path / "raw" / "usda").mkdir(parents=True)
    for size in range(60):
        (tmp_path / "raw" / "usda" / f"{size}.xlsx").write_bytes(b"x" * size)
    assert (
        main(["decode", "--input", str(tmp_path / "raw"), "--output", str(tmp_path)])
        == 0
    )
    report_df = spark.read.parquet(table_path(str(tmp_path), "unreadable_workbooks"))
    assert_rows_equal(
        report_df.select("file_name"), [(f"{size}.xlsx",) for size in range(60)]
    )
