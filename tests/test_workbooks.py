import io
import zipfile
from datetime import datetime

import pytest

from flatlens.plans.intake import load_listing_workbooks, prepare_market_from_sources
from flatlens.schemas import LISTINGS_SCHEMA
from tests.support import read_text, collect_sorted_tuples, write_tables

SHEET_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def text(cell_ref: str, value: str) -> str:
    return f'<c r="{cell_ref}" t="inlineStr"><is><t>{value}</t></is></c>'


def make_workbook(rows_xml: str) -> bytes:
    """Build a synthetic XLSX workbook whose first sheet, stored as sheet2.xml, holds the rows."""
    parts = {
        "xl/workbook.xml": (
            f'<workbook {SHEET_NS} xmlns:r="{RELATIONSHIPS_NS}">'
            '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            "<Relationships>"
            f'<Relationship Id="a" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>"
        ),
        "xl/sharedStrings.xml": (
            f"<sst {SHEET_NS}><si><t>title</t></si>"
            "<si><r><t> rich&#13;\n</t></r><r><t>text_x000D_ </t></r></si><si><t/></si></sst>"
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {SHEET_NS}/>",
        "xl/worksheets/sheet2.xml": (
            f"<worksheet {SHEET_NS}><sheetData>{rows_xml}</sheetData></worksheet>"
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, part in parts.items():
            archive.writestr(name, part)
    return buffer.getvalue()


HEADER = (
    f'<row r="1"><c r="A1" t="s"><v>0</v></c>{text("B1", "note")}{text("C1", "listing_id")}'
    f'{text("Z1", "area_m2")}{text("AA1", "posted_at")}</row>'
)
ROWS = (
    '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2"><v>5e9</v></c>'
    '<c r="Z2"><v>61.5</v></c><c><v>45292.25</v></c></row>'
    '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="Z3"/></row>'
    f'<row r="7"><c r="C7"><v>1.5</v></c>{text("Z7", " 70 ")}{text("AA7", "45292")}</row>'
    f'<row>{text("B8", "only a note")}<c r="Z8" t="e"><v>#DIV/0!</v></c></row>'
)
EXPECTED = [
    (2, " rich\r\ntext\r ", 5_000_000_000, 61.5, datetime(2024, 1, 1, 6)),
    (7, None, None, 70.0, None),
    (8, None, None, None, None),
]
COLUMNS = ["row_no", "title", "listing_id", "area_m2", "posted_at"]


def test_parses_cell_types_and_reports_invalid_files(spark, tmp_path):
    # The last four files are intentionally corrupt or have an unsupported extension.
    files = {
        "good.XLSX": make_workbook(HEADER + ROWS),
        "header.xlsx": make_workbook(HEADER),
        "cut.xlsx": make_workbook(HEADER + ROWS)[:-30],
        "broken_late.xlsx": make_workbook(HEADER + ROWS + "<row><c>"),
        "null.xlsx": None,
        "old.xls": make_workbook(HEADER + ROWS),
    }
    workbooks = [
        {"workbook_id": workbook_id, "file_name": name, "content": content}
        for workbook_id, (name, content) in enumerate(files.items())
    ]
    data_dir = write_tables(tmp_path / "in", listing_workbooks=workbooks)
    assert (
        collect_sorted_tuples(
            load_listing_workbooks(spark, data_dir, f"{tmp_path}/out"), *COLUMNS
        )
        == EXPECTED
    )

    saved_df = spark.read.parquet(f"{tmp_path}/out/loaded_listings.parquet")
    assert set(LISTINGS_SCHEMA.names) <= set(saved_df.columns)
    failed_df = spark.read.parquet(f"{tmp_path}/out/failed_files.parquet")
    assert collect_sorted_tuples(failed_df, "workbook_id", "file_status") == [
        (2, "unreadable"),
        (3, "unreadable"),
        (4, "unreadable"),
        (5, "unsupported"),
    ]


def test_prepares_market_from_workbooks_and_map_elements(spark, tmp_path):
    sheet_rows = [
        ("district", "ward", "area_m2", "total_price"),
        (" North ", "First", "50", "2000000000"),
        ("Unmapped", "First", "50", ""),
        ("North", "", "50", "1000000000"),
        ("North", "Second", "5", "1000000000"),
    ]
    rows_xml = "".join(
        f"<row>{''.join(text(f'{column}{row_no}', v) for column, v in zip('ABCD', row) if v)}</row>"
        for row_no, row in enumerate(sheet_rows, 1)
    )
    # The second file is intentionally corrupt.
    workbooks = [
        {"workbook_id": workbook_id, "file_name": "crawl.xlsx", "content": content}
        for workbook_id, content in enumerate([make_workbook(rows_xml), b"cut off"])
    ]
    tags = [{"k": "amenity", "v": "school"}]
    school = {
        "element_id": 1,
        "element_type": "node",
        "district": "North",
        "tags": tags,
    }
    data_dir = write_tables(
        tmp_path / "in", listing_workbooks=workbooks, map_elements=[school] * 2
    )

    result_df = prepare_market_from_sources(spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted_tuples(
        result_df, "row_no", "district_clean", "price_per_m2", "amenity_score"
    ) == [
        (2, "North", 4e7, 1.3),
        (3, "Unmapped", None, 1.0),
        (4, "North", 2e7, None),
    ]
    logs_dir = f"{tmp_path}/out/logs"
    assert collect_sorted_tuples(
        spark.read.parquet(f"{logs_dir}/cleaning_log.parquet"), "row_no"
    ) == [(5,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{logs_dir}/failed_files.parquet"), "workbook_id"
    ) == [(1,)]
    assert "North,Second" in read_text(tmp_path / "out/neighborhood_amenities.csv")
