"""Check corpus queries against their reference SQL. All edge-case rows are synthetic."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orrery.llm.quality import document_quality
from orrery.llm.quality_sql import DOCUMENT_QUALITY
from orrery.llm.url_filters import page_url_verdicts
from orrery.llm.url_filters_sql import PAGE_URL_VERDICTS
from tests.llm.support import EDGE_CASE_DOCUMENTS, in_order
from tests.support import values

_LOW_QUALITY_TEXTS = [
    "a b c a b c a",
    "\x0b- x\n- x\n\n* y…\r\nz... ",
    "#1 $2 ÉA 34",
    "no " * 60,
]
_URLS = """
    :// example.com/en/ http://WWW.Example.COM/en/a http://a.example.com/en/?b http://a.com/EN/
    http://a.net/es/#/fr/ http://xnet/es/ http://a.com:80/ http://É.org/Calendar/7?month=2
    http://casino.org/poker http://casinos.org?ads http://casino.com/ a?b://c.net/fr/://d
""".split()
_EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": doc_id, "text": text, "lang": lang}
        for doc_id, text in [*EDGE_CASE_DOCUMENTS, *enumerate(_LOW_QUALITY_TEXTS)]
        for lang in ("en", None)
    ],
    "pages": [
        {"page_id": page_id, "url": url}
        for url in [*_URLS, "", None]
        for page_id in (1, 1, None)
    ],
}


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    "table, query, statement",
    [
        ("documents", document_quality, DOCUMENT_QUALITY),
        ("pages", page_url_verdicts, PAGE_URL_VERDICTS),
    ],
    ids=["quality", "urls"],
)
def test_matches_sql(spark, sample, tmp_path, table, query, statement, data):
    rows = pq.read_table(f"{sample}/{table}.parquet")
    if data != "sample":
        rows = pa.Table.from_pylist(
            _EDGE_CASE_ROWS[table] if data == "odd" else [], rows.schema
        )
    pq.write_table(rows, tmp_path / f"{table}.parquet")
    expected = duckdb.connect().register(table, rows).sql(statement)
    actual = query(spark, str(tmp_path))
    assert actual.columns == expected.columns
    assert values(actual) == in_order(expected.fetchall())
