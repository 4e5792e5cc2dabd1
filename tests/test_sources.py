"""Sources and sinks: workbooks with every cell form, CSV round trips, declared schemas."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import types as T

from shopfloor import schemas
from shopfloor.plans import stores
from shopfloor.sources import tables

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(path, sheets, shared):
    """A minimal workbook: ``sheets`` is a list of (name, rows of XML cell strings)."""
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", "<Types/>")
        names = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>{names}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="x" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets))
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        for i, (_, rows) in enumerate(sheets):
            body = "".join(f'<row r="{n + 1}">{"".join(cells)}</row>' for n, cells in enumerate(rows))
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')


def _inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


def _num(ref, v):
    return f'<c r="{ref}"><v>{v}</v></c>'


def _shared(ref, i):
    return f'<c r="{ref}" t="s"><v>{i}</v></c>'


HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID", "Country", "Note"]


def _header_row():
    return [_inline(f"{chr(65 + i)}1", h) for i, h in enumerate(HEADER)]


def test_declared_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame([(1, "A", "large")], "Store long, Type string, Size string").write.parquet(
        f"{folder}/store_profiles.parquet"
    )
    with pytest.raises(tables.SchemaMismatch, match="Size"):
        tables.store_profiles(spark, folder)


def test_outputs_replace_only_their_own_folders(spark):
    from shopfloor.sources.outputs import OutputInUse, read_parquet, write_parquet

    root = tempfile.mkdtemp(prefix="outputs-")
    foreign = os.path.join(root, "someone_elses")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w") as fh:
        fh.write("not ours")
    df = spark.range(3)
    with pytest.raises(OutputInUse):
        write_parquet(df, foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))
    ours = os.path.join(root, "ours")
    write_parquet(df, ours)
    write_parquet(spark.range(5), ours)
    assert read_parquet(spark, ours).count() == 5


def _store_files(sales, conditions):
    """Made-up store files; the columns of the conditions come in another order."""
    folder = tempfile.mkdtemp(prefix="csv-")
    files = {
        "weekly_dept_sales": f"Store,Dept,Date,Weekly_Sales,IsHoliday\n{sales}\n",
        "store_profiles": "Store,Type,Size\n1,A,NA\n",
        "store_conditions": "IsHoliday,Unemployment,CPI,MarkDown5,MarkDown4,MarkDown3,MarkDown2,MarkDown1,"
        f"Fuel_Price,Temperature,Date,Store\n{conditions}\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as fh:
            fh.write(text)
    return folder


def test_csv_columns_are_found_by_name(spark):
    folder = _store_files("1,2,2021-01-08,10.5,FALSE", "FALSE,5.5,200.25,NA,NA,NA,NA,3.5,2.75,40,2021-01-08,1")
    row = stores.read_store_csv(spark, folder).first()
    assert (row.Weekly_Sales, row.CPI, row.MarkDown1, row.MarkDown5, row.Size) == (10.5, 200.25, 3.5, None, None)


def test_csv_field_fails_in_a_column_that_is_left_out(spark):
    folder = _store_files("1,2,2021-01-08,10.5,FALSE", "maybe,5.5,200.25,NA,NA,NA,NA,3.5,2.75,40,2021-01-08,1")
    with pytest.raises(Exception, match="maybe|MALFORMED"):
        stores.read_store_csv(spark, folder).select("Store", "CPI").collect()
