"""Parsing of register lines: quoting, decoding, cleaning and the member gate.

Every line here is made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from cadlake.config import LINES_SCHEMA
from cadlake.functions.columns import month_from_path, name_key
from cadlake.sources import lines as line_src


def _record(fields: list[str]) -> str:
    return ";".join(fields)


def _base_fields() -> list[str]:
    f = [f'"{i}"' for i in range(30)]
    f[0], f[5], f[11], f[12], f[19], f[20] = '"00000001"', '"02"', '"5211701"', '""', '"SP"', '"2001"'
    return f


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES_SCHEMA)


def python_split(text: str) -> list[str]:
    """Brute-force field splitter: the rule written as a loop."""
    out, i, n = [], 0, len(text)
    while True:
        start = i
        if i < n and text[i] == '"':
            i += 1
            while i < n:
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        i += 2
                        continue
                    i += 1
                    break
                i += 1
        while i < n and text[i] != ";":
            i += 1
        out.append(text[start:i])
        if i >= n:
            return out
        i += 1


ODD_LINES = [
    '"a;b";c;;"x""y";',
    '',
    ';',
    '"unterminated;still',
    ' "lead";"""02""";"end\\";after',
    'a"b;"c"d;e',
    '"é";"ç"',
]


def test_split_matches_brute_force(spark):
    rows = [("p", "m", i + 1, s.encode("latin-1")) for i, s in enumerate(ODD_LINES)]
    got = {r.line_no: r for r in line_src.split_lines(_lines(spark, rows)).collect()}
    for i, s in enumerate(ODD_LINES):
        assert list(got[i + 1].fields) == python_split(s), s


def test_quoted_semicolon_and_trailing_backslash_do_not_shift(spark):
    f = _base_fields()
    f[4] = '"TRADE; NAME\\"'
    f[13] = '"RUA"'
    rows = [("ano=2025/mes=01/a.zip", "m", 1, _record(f).encode("latin-1"))]
    rec = line_src.parse_records(_lines(spark, rows)).collect()[0]
    assert rec.cnpj_basico == "00000001" and rec.cnae_principal == "5211701" and rec.uf == "SP"
    assert rec.cod_mun_rfb == "2001" and rec.mes_competencia == "2025-01"


def test_cleaning_removes_quotes_and_outer_space_and_empties_to_null(spark):
    f = _base_fields()
    f[5] = ' """02""" '
    f[19] = '" sp\t"'
    f[12] = '"  "'
    rows = [("2025-03/a.zip", "m", 1, _record(f).encode("latin-1"))]
    rec = line_src.parse_records(_lines(spark, rows)).collect()[0]
    assert rec.situacao_cadastral == "02" and rec.uf == "sp" and rec.cnae_secundario is None
    assert rec.mes_competencia == "2025-03"


def test_short_member_is_skipped_whole(spark):
    good, short = _base_fields(), _base_fields()[:29]
    rows = [("ano=2025/mes=01/a.zip", "ok", 1, _record(good).encode()),
            ("ano=2025/mes=01/a.zip", "ok", 2, _record(good).encode()),
            ("ano=2025/mes=01/a.zip", "short", 1, _record(short).encode()),
            ("ano=2025/mes=01/a.zip", "short", 2, _record(good).encode())]
    lines = _lines(spark, rows)
    recs = line_src.parse_records(lines).collect()
    assert sorted((r.member_name, r.line_no) for r in recs) == [("ok", 1), ("ok", 2)]
    gate = line_src.short_members(lines, with_line_counts=True).collect()
    assert [(g.member_name, g.n_fields, g.lines) for g in gate] == [("short", 29, 2)]


def test_same_text_in_both_encodings_decodes_identically(spark):
    text = '"SÃO JOSÉ";"ÇA"'
    rows = [("p", "latin", 1, text.encode("latin-1")), ("p", "utf", 1, text.encode("utf-8")),
            ("p", "ascii", 1, b"plain")]
    got = {r.member_name: r for r in line_src.decode_lines(_lines(spark, rows), "auto").collect()}
    assert got["latin"].text == got["utf"].text == text
    assert (got["latin"].encoding, got["utf"].encoding, got["ascii"].encoding) == ("latin1", "utf-8", "utf-8")


def test_month_from_path(spark):
    paths = ["ano=2025/mes=01/x.zip", "ano=2025/mes=11/lote2/x.zip", "2025-06/x.zip", "x/2024-12/y (1).zip",
             "notes/x.zip", "ano=2025/mes=3/x.zip"]
    df = spark.createDataFrame([(p,) for p in paths], "p STRING").select("p", month_from_path("p").alias("m"))
    got = {r.p: r.m for r in df.collect()}
    assert got == {"ano=2025/mes=01/x.zip": "2025-01", "ano=2025/mes=11/lote2/x.zip": "2025-11",
                   "2025-06/x.zip": "2025-06", "x/2024-12/y (1).zip": "2024-12", "notes/x.zip": None,
                   "ano=2025/mes=3/x.zip": "2025-03"}


def test_name_key_ignores_case_and_accents_only(spark):
    names = ["São Paulo", "SAO PAULO", "são paulo", "Pau-d'Arco", "Ôiarí-Mirim"]
    df = spark.createDataFrame([(n,) for n in names], "n STRING").select(name_key("n").alias("k"))
    assert [r.k for r in df.collect()] == ["SAO PAULO", "SAO PAULO", "SAO PAULO", "PAU-D'ARCO", "OIARI-MIRIM"]


def test_empty_input_keeps_schema(spark):
    lines = _lines(spark, [])
    recs = line_src.parse_records(lines)
    assert recs.count() == 0
    assert recs.columns == ["file_path", "member_name", "line_no", "mes_competencia", "cnpj_basico",
                            "situacao_cadastral", "cnae_principal", "cnae_secundario", "uf", "cod_mun_rfb"]
    assert recs.select(F.col("cnpj_basico")).schema.fields[0].dataType.simpleString() == "string"


def test_split_matches_brute_force_on_random_lines(spark):
    import random

    rng = random.Random(7)
    alphabet = ['a', 'b', ';', '"', ' ', '\\', 'é', '0']
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    rows = [("p", "m", i + 1, s.encode("latin-1")) for i, s in enumerate(texts)]
    got = {r.line_no: list(r.fields) for r in line_src.split_lines(_lines(spark, rows)).collect()}
    wrong = [t for i, t in enumerate(texts) if got[i + 1] != python_split(t)]
    assert not wrong, wrong[:5]
