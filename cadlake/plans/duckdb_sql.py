"""The queries restated in DuckDB SQL over the same tables (registered as
views under their table names). Tests run both engines on the same folder
and compare results; the SQL is an independent statement of each rule.

``REGISTER_CTES`` states the shared layers once; each query constant is
those CTEs followed by its own SELECT.
"""

# Text of one raw line: every byte read as the ISO-8859-1 character of the
# same value. Fields: quote-aware ';' split. Outer white space: Unicode aware.
_LATIN1 = ("array_to_string(list_transform(range(octet_length(raw_line)), "
           "lambda i: chr(('0x' || substr(hex(raw_line), 2 * i + 1, 2))::INTEGER)), '')")
_FIELDS = r"""regexp_extract_all(';' || text, ';("[^"]*(?:""[^"]*)*(?:"[^;]*|$)|[^;]*)', 1)"""
_WS = r"[\s\p{Z}\x{85}\x{0B}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean(x: str) -> str:
    return f"nullif({_strip(f'replace({x}, chr(34), {chr(39)}{chr(39)})')}, '')"


def _zfill(x: str) -> str:
    return f"(CASE WHEN length({x}) < 4 THEN lpad({x}, 4, '0') ELSE {x} END)"


_CODES = "['5211701','5211702','5211799','5250801','5250802','5250803','5250804','5310501','5320201','5320202','4930201']"
_PRIMARY = f"coalesce(list_contains({_CODES}, cnae_principal), false)"
_SECONDARY = f"list_has_any(string_split(replace(coalesce(cnae_secundario, ''), ' ', ''), ','), {_CODES})"
_MONTH = r"""coalesce(
      CASE WHEN regexp_matches(file_path, 'ano=\d{4}/mes=\d{1,2}(/|$)')
           THEN regexp_extract(file_path, 'ano=(\d{4})/mes=(\d{1,2})(?:/|$)', 1) || '-' ||
                lpad(regexp_extract(file_path, 'ano=(\d{4})/mes=(\d{1,2})(?:/|$)', 2), 2, '0') END,
      CASE WHEN regexp_matches(file_path, '(^|/)\d{4}-\d{2}/')
           THEN regexp_extract(file_path, '(?:^|/)(\d{4})-(\d{2})/', 1) || '-' ||
                regexp_extract(file_path, '(?:^|/)(\d{4})-(\d{2})/', 2) END)"""

REGISTER_CTES = f"""
WITH decoded AS (
  SELECT file_path, member_name, line_no, {_LATIN1} AS text FROM estab_lines
), split AS (
  SELECT file_path, member_name, line_no, {_FIELDS} AS f FROM decoded
), short_members AS (
  SELECT file_path, member_name, len(f) AS n_fields FROM split WHERE line_no = 1 AND len(f) < 30
), cleaned AS (
  SELECT file_path, member_name, line_no,
    {_clean('f[1]')} AS cnpj_basico, {_clean('f[6]')} AS situacao_cadastral, {_clean('f[12]')} AS cnae_principal,
    {_clean('f[13]')} AS cnae_secundario, {_clean('f[20]')} AS uf, {_clean('f[21]')} AS cod_mun_rfb
  FROM split WHERE len(f) >= 21
), records AS (
  SELECT s.file_path, s.member_name, s.line_no, {_MONTH} AS mes_competencia,
    {_clean('f[1]')} AS cnpj_basico, {_clean('f[2]')} AS cnpj_ordem, {_clean('f[3]')} AS cnpj_dv,
    {_clean('f[6]')} AS situacao_cadastral, {_clean('f[8]')} AS motivo_situacao, {_clean('f[12]')} AS cnae_principal,
    {_clean('f[13]')} AS cnae_secundario, {_clean('f[20]')} AS uf, {_clean('f[21]')} AS cod_mun_rfb
  FROM split s ANTI JOIN short_members m ON s.file_path = m.file_path AND s.member_name = m.member_name
), silver AS (
  SELECT cnpj_basico, cnae_principal, cnae_secundario, {_zfill('cod_mun_rfb')} AS cod_mun_rfb,
         upper(uf) AS uf, mes_competencia
  FROM records
  WHERE mes_competencia LIKE '2025-%' AND cnpj_basico IS NOT NULL AND situacao_cadastral = '02'
    AND ({_PRIMARY} OR {_SECONDARY})
), lookup AS (
  SELECT {_zfill(_strip('cod_mun_rfb'))} AS cod_mun_rfb, upper({_strip('nome_mun_rfb')}) AS nome_mun_rfb
  FROM mun_lookup
), authority AS (
  SELECT cd_mun, upper(nm_mun) AS nm_mun, upper(nm_uf_sigla) AS nm_uf_sigla, ar_mun_2025,
         strip_accents(upper(nm_mun)) AS name_key
  FROM ibge_areas
), exc AS (
  SELECT {_zfill('cod_mun_rfb')} AS cod_mun_rfb, uf_rfb, codigo_ibge_7, uf_ibge, nome_municipio_ibge
  FROM geo_exceptions
), master_rows AS (
  SELECT l.cod_mun_rfb, l.nome_mun_rfb,
         CASE WHEN l.cod_mun_rfb = '9707' THEN 'EX' ELSE e.uf_ibge END AS uf_ibge,
         CASE WHEN l.cod_mun_rfb = '9707' THEN NULL ELSE e.codigo_ibge_7 END AS codigo_ibge_7
  FROM lookup l JOIN exc e ON l.cod_mun_rfb = e.cod_mun_rfb
  UNION ALL
  SELECT cod_mun_rfb, nome_mun_rfb, 'EX', NULL FROM lookup
  WHERE cod_mun_rfb = '9707' AND cod_mun_rfb NOT IN (SELECT cod_mun_rfb FROM exc)
  UNION ALL
  SELECT l.cod_mun_rfb, l.nome_mun_rfb, a.nm_uf_sigla, a.cd_mun
  FROM lookup l LEFT JOIN authority a ON strip_accents(upper(l.nome_mun_rfb)) = a.name_key
  WHERE l.cod_mun_rfb <> '9707' AND l.cod_mun_rfb NOT IN (SELECT cod_mun_rfb FROM exc)
), master AS (
  SELECT m.cod_mun_rfb, m.nome_mun_rfb, m.uf_ibge, m.codigo_ibge_7, a.ar_mun_2025 AS area_km2
  FROM master_rows m LEFT JOIN authority a ON a.cd_mun = m.codigo_ibge_7
), master_one AS (
  SELECT cod_mun_rfb, uf_ibge, min(nome_mun_rfb) AS nome_mun_rfb, min(codigo_ibge_7) AS codigo_ibge_7
  FROM master WHERE uf_ibge IS NOT NULL GROUP BY cod_mun_rfb, uf_ibge
), gold AS (
  SELECT s.cnpj_basico, s.cnae_principal, s.cnae_secundario, s.uf, s.cod_mun_rfb,
         m.nome_mun_rfb AS nome_municipio_rfb, m.codigo_ibge_7, s.mes_competencia
  FROM silver s LEFT JOIN master_one m ON s.cod_mun_rfb = m.cod_mun_rfb AND s.uf = m.uf_ibge
), gold_contract AS (
  SELECT cnpj_basico AS CNPJ_COMPLETO, cnae_principal AS CNAE_PRINCIPAL, cnae_secundario AS CNAE_SECUNDARIO,
         uf AS UF, cod_mun_rfb AS COD_MUN_RFB, nome_municipio_rfb AS NOME_MUNICIPIO,
         CAST(codigo_ibge_7 AS INTEGER) AS CODIGO_IBGE_7, mes_competencia AS MES_COMPETENCIA
  FROM gold
), final AS (
  SELECT cnpj_basico AS CNPJ_COMPLETO, cnae_principal AS CNAE_PRINCIPAL, cnae_secundario AS CNAE_SECUNDARIO,
         uf AS UF, nome_municipio_rfb AS NOME_MUNICIPIO, CAST(codigo_ibge_7 AS INTEGER) AS CODIGO_IBGE_7,
         mes_competencia AS MES_COMPETENCIA
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_basico ORDER BY mes_competencia NULLS LAST,
               uf NULLS LAST, cod_mun_rfb NULLS LAST, cnae_principal NULLS LAST, cnae_secundario NULLS LAST) AS rn
        FROM gold WHERE cnpj_basico IS NOT NULL) WHERE rn = 1
)
"""

BUILD_SILVER_SQL = REGISTER_CTES + "SELECT * FROM silver"
ENRICH_GOLD_SQL = REGISTER_CTES + "SELECT * FROM gold"
BUILD_GEO_MASTER_SQL = REGISTER_CTES + "SELECT * FROM master"
DEDUP_FIRST_FINAL_SQL = REGISTER_CTES + "SELECT * FROM final"
COMPANIES_PER_CITY_SQL = REGISTER_CTES + """
SELECT UF, NOME_MUNICIPIO, CODIGO_IBGE_7, count(*) AS companies FROM final
GROUP BY UF, NOME_MUNICIPIO, CODIGO_IBGE_7"""

SUMMARY_BY_CITY_SQL = COMPANIES_PER_CITY_SQL

STAGE_FUNNEL_SQL = REGISTER_CTES + """
, c AS (
  SELECT 0 AS i, 'raw' AS stage, (SELECT count(*) FROM records WHERE mes_competencia LIKE '2025-%') AS rows
  UNION ALL SELECT 1, 'silver', (SELECT count(*) FROM silver)
  UNION ALL SELECT 2, 'gold', (SELECT count(*) FROM gold)
  UNION ALL SELECT 3, 'final', (SELECT count(*) FROM final))
SELECT stage, CAST(rows AS BIGINT) AS rows,
  CASE WHEN i = 0 THEN 1.0 ELSE rows / nullif(lag(rows) OVER (ORDER BY i), 0) END AS retention
FROM c"""

DISTRIBUTION_BY_ACTIVITY_SQL = REGISTER_CTES + """
, c AS (SELECT CNAE_PRINCIPAL, count(*) AS companies FROM final GROUP BY CNAE_PRINCIPAL),
r AS (SELECT *, row_number() OVER (ORDER BY companies DESC, CNAE_PRINCIPAL ASC NULLS LAST) AS rk FROM c),
b AS (SELECT CASE WHEN rk <= 4 THEN CNAE_PRINCIPAL ELSE 'Others' END AS CNAE_PRINCIPAL, sum(companies) AS companies
      FROM r GROUP BY 1)
SELECT CNAE_PRINCIPAL, CAST(companies AS BIGINT) AS companies, companies / sum(companies) OVER () AS share FROM b"""

DISTRIBUTION_BY_STATE_SQL = REGISTER_CTES + """
SELECT UF, count(*) AS companies, count(*) / sum(count(*)) OVER () AS share FROM final GROUP BY UF"""

MATCH_OVERLAP_SQL = REGISTER_CTES + f"""
SELECT count(*) AS total, count(*) FILTER ({_PRIMARY}) AS primary_matches,
  count(*) FILTER ({_SECONDARY}) AS secondary_matches,
  count(*) FILTER ({_PRIMARY} AND {_SECONDARY}) AS both_matches,
  count(*) FILTER ({_PRIMARY}) + count(*) FILTER ({_SECONDARY}) - count(*) FILTER ({_PRIMARY} AND {_SECONDARY}) = count(*) AS consistent
FROM gold"""

DUPLICATE_GROUPS_SQL = REGISTER_CTES + """
SELECT count(*) AS groups, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT cnpj_basico, mes_competencia, count(*) AS n FROM gold GROUP BY 1, 2 HAVING count(*) > 1)"""

PERIOD_CHECK_SQL = REGISTER_CTES + """
SELECT count(DISTINCT mes_competencia) AS distinct_months,
  count(*) FILTER (mes_competencia = '2025-01') AS rows_expected, count(*) AS total,
  count(DISTINCT mes_competencia) = 1 AND count(*) FILTER (mes_competencia = '2025-01') = count(*) AND count(*) > 0 AS passed
FROM gold WHERE mes_competencia = '2025-01'"""

_MISSING_NAME = f"(nome_municipio_rfb IS NULL OR {_strip('nome_municipio_rfb')} = '')"
_MISSING_CODE = "(codigo_ibge_7 IS NULL)"

NULL_OVERLAP_SQL = REGISTER_CTES + f"""
SELECT count(*) AS total, count(*) FILTER ({_MISSING_NAME}) AS missing_name,
  count(*) FILTER ({_MISSING_CODE}) AS missing_code,
  count(*) FILTER ({_MISSING_NAME} AND {_MISSING_CODE}) AS both,
  count(*) FILTER ({_MISSING_NAME} OR {_MISSING_CODE}) AS either,
  count(*) FILTER ({_MISSING_NAME} AND NOT {_MISSING_CODE}) AS name_only,
  count(*) FILTER ({_MISSING_CODE} AND NOT {_MISSING_NAME}) AS code_only,
  coalesce(count(*) FILTER ({_MISSING_NAME} AND {_MISSING_CODE}) / nullif(count(*), 0), 0.0) AS impact
FROM gold"""

NULLS_BY_STATE_SQL = REGISTER_CTES + f"""
SELECT uf, count(*) AS total, count(*) FILTER ({_MISSING_NAME}) AS missing_name,
  count(*) FILTER ({_MISSING_CODE}) AS missing_code
FROM gold GROUP BY uf HAVING count(*) FILTER ({_MISSING_NAME}) + count(*) FILTER ({_MISSING_CODE}) > 0"""

_MISSING_CONTRACT = f"(NOME_MUNICIPIO IS NULL OR {_strip('NOME_MUNICIPIO')} = '' OR CODIGO_IBGE_7 IS NULL)"

MISSING_ROWS_BY_STATE_SQL = REGISTER_CTES + f"""
SELECT UF, count(*) AS rows FROM gold_contract WHERE {_MISSING_CONTRACT} GROUP BY UF"""

FILTER_MISSING_GEOGRAPHY_SQL = REGISTER_CTES + f"""
SELECT CNPJ_COMPLETO, UF, COD_MUN_RFB, NOME_MUNICIPIO, CODIGO_IBGE_7, MES_COMPETENCIA
FROM gold_contract WHERE {_MISSING_CONTRACT}"""

CLEAN_STRINGS_SQL = REGISTER_CTES + "SELECT * FROM cleaned"

NORMALIZE_KEYS_SQL = REGISTER_CTES + f"""
SELECT file_path, member_name, line_no, upper(uf) AS uf, {_zfill('cod_mun_rfb')} AS cod_mun_rfb FROM cleaned"""

FILTER_ACTIVE_STATUS_SQL = REGISTER_CTES + """
SELECT file_path, member_name, line_no, situacao_cadastral FROM cleaned WHERE situacao_cadastral = '02'"""

DROP_NULL_KEYS_SQL = REGISTER_CTES + f"""
SELECT file_path, member_name, line_no, cnpj_basico FROM cleaned
WHERE cnpj_basico IS NOT NULL AND {_strip('cnpj_basico')} <> ''"""

_PATTERN = "'(^|,)(5211701|5211702|5211799|5250801|5250802|5250803|5250804|5310501|5320201|5320202|4930201)(,|$)'"

MATCH_CODES_REGEX_SQL = REGISTER_CTES + f"""
SELECT file_path, member_name, line_no, cnae_principal, cnae_secundario FROM cleaned
WHERE coalesce(regexp_matches(cnae_principal, {_PATTERN}), false) OR coalesce(regexp_matches(cnae_secundario, {_PATTERN}), false)"""

MATCH_CODES_TOKENS_SQL = REGISTER_CTES + f"""
SELECT file_path, member_name, line_no,
  CASE WHEN {_PRIMARY} AND {_SECONDARY} THEN 'both' WHEN {_PRIMARY} THEN 'primary' ELSE 'secondary' END AS matched_on
FROM cleaned WHERE {_PRIMARY} OR {_SECONDARY}"""

PROJECT_GOLD_CONTRACT_SQL = REGISTER_CTES + "SELECT * FROM gold_contract"

FILTER_PERIOD_SQL = REGISTER_CTES + """
SELECT CNPJ_COMPLETO, MES_COMPETENCIA FROM gold_contract WHERE MES_COMPETENCIA IN ('01', '1', '2025-01')"""

QUERY_GOLD_BY_STATE_SQL = REGISTER_CTES + "SELECT * FROM final WHERE UF = 'SP'"

COMPANY_DENSITY_BY_AREA_SQL = REGISTER_CTES + """
SELECT f.CODIGO_IBGE_7 AS codigo_ibge_7, count(*) AS companies, a.ar_mun_2025 AS area_km2,
  count(*) / a.ar_mun_2025 AS density
FROM final f JOIN ibge_areas a ON a.cd_mun = f.CODIGO_IBGE_7
WHERE f.CODIGO_IBGE_7 IS NOT NULL AND a.ar_mun_2025 > 0
GROUP BY f.CODIGO_IBGE_7, a.ar_mun_2025"""

MONTHLY_ENTRIES_EXITS_SQL = REGISTER_CTES + """
, p AS (SELECT DISTINCT cnpj_basico, mes_competencia FROM silver),
months AS (SELECT '2025-' || lpad(CAST(m AS VARCHAR), 2, '0') AS mes,
                  '2025-' || lpad(CAST(m - 1 AS VARCHAR), 2, '0') AS prev FROM range(2, 13) t(m))
SELECT mes AS mes_competencia,
  (SELECT count(*) FROM p WHERE p.mes_competencia = mes) AS present,
  (SELECT count(*) FROM p WHERE p.mes_competencia = mes AND p.cnpj_basico NOT IN
     (SELECT cnpj_basico FROM p q WHERE q.mes_competencia = prev)) AS entered,
  (SELECT count(*) FROM p WHERE p.mes_competencia = prev AND p.cnpj_basico NOT IN
     (SELECT cnpj_basico FROM p q WHERE q.mes_competencia = mes)) AS "left"
FROM months"""

STATUS_TRANSITIONS_SQL = REGISTER_CTES + """
, m AS (
  SELECT cnpj_basico, cnpj_ordem, cnpj_dv, mes_competencia, max(situacao_cadastral) AS status
  FROM records
  WHERE mes_competencia LIKE '2025-%' AND cnpj_basico IS NOT NULL AND cnpj_ordem IS NOT NULL AND cnpj_dv IS NOT NULL
  GROUP BY 1, 2, 3, 4
  HAVING count(DISTINCT coalesce(situacao_cadastral, chr(0))) = 1
), t AS (
  SELECT lag(status) OVER w AS from_status, status AS to_status, lag(mes_competencia) OVER w AS prev
  FROM m WINDOW w AS (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY mes_competencia)
)
SELECT from_status, to_status, count(*) AS transitions FROM t WHERE prev IS NOT NULL GROUP BY 1, 2"""

DEDUP_LATEST_FINAL_SQL = REGISTER_CTES + """
SELECT cnpj_basico AS CNPJ_COMPLETO, cnae_principal AS CNAE_PRINCIPAL, cnae_secundario AS CNAE_SECUNDARIO,
       uf AS UF, nome_municipio_rfb AS NOME_MUNICIPIO, CAST(codigo_ibge_7 AS INTEGER) AS CODIGO_IBGE_7,
       mes_competencia AS MES_COMPETENCIA
FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_basico ORDER BY mes_competencia DESC NULLS LAST,
             uf NULLS LAST, cod_mun_rfb NULLS LAST, cnae_principal NULLS LAST, cnae_secundario NULLS LAST) AS rn
      FROM gold WHERE cnpj_basico IS NOT NULL) WHERE rn = 1"""

JOIN_CODE_LOOKUP_SQL = REGISTER_CTES + """
SELECT s.cnpj_basico, s.cod_mun_rfb, s.uf, s.mes_competencia, l.nome_mun_rfb
FROM silver s LEFT JOIN lookup l ON s.cod_mun_rfb = l.cod_mun_rfb"""

JOIN_NORMALIZED_NAME_SQL = REGISTER_CTES + """
SELECT l.cod_mun_rfb, l.nome_mun_rfb, a.cd_mun, a.nm_uf_sigla, a.ar_mun_2025
FROM lookup l LEFT JOIN authority a ON strip_accents(upper(l.nome_mun_rfb)) = a.name_key"""

ORPHAN_CODES_SQL = REGISTER_CTES + """
SELECT COD_MUN_RFB, coalesce(UF, '') AS UF, count(*) AS rows FROM gold_contract g
WHERE NOT EXISTS (SELECT 1 FROM lookup l WHERE l.cod_mun_rfb = g.COD_MUN_RFB)
GROUP BY 1, 2 ORDER BY rows DESC, COD_MUN_RFB ASC NULLS LAST, UF ASC NULLS LAST LIMIT 50"""

_UNMAPPED = f"""
, unmapped AS (
  SELECT g.COD_MUN_RFB, l.nome_mun_rfb AS NOME_MUN_RFB, g.UF, count(*) AS rows
  FROM gold_contract g JOIN lookup l ON l.cod_mun_rfb = g.COD_MUN_RFB
  WHERE {_MISSING_CONTRACT}
    AND NOT EXISTS (SELECT 1 FROM master m WHERE m.cod_mun_rfb = g.COD_MUN_RFB AND m.codigo_ibge_7 IS NOT NULL)
  GROUP BY 1, 2, 3
  ORDER BY rows DESC, COD_MUN_RFB ASC NULLS LAST, UF ASC NULLS LAST, NOME_MUN_RFB ASC NULLS LAST LIMIT 100
), exact AS (
  SELECT u.COD_MUN_RFB, u.NOME_MUN_RFB, u.UF, min(a.cd_mun) AS cd_mun
  FROM unmapped u LEFT JOIN authority a
    ON a.nm_uf_sigla = u.UF AND replace(upper(a.nm_mun), ' ', '') = replace(upper(u.NOME_MUN_RFB), ' ', '')
  GROUP BY 1, 2, 3
)"""

KNOWN_BUT_UNMAPPED_SQL = REGISTER_CTES + _UNMAPPED + "SELECT * FROM unmapped"

SUGGEST_EXACT_SQL = REGISTER_CTES + _UNMAPPED + """
SELECT COD_MUN_RFB, UF, cd_mun, CASE WHEN cd_mun IS NULL THEN 'no match' ELSE 'found' END AS status FROM exact"""

SUGGEST_FUZZY_SQL = REGISTER_CTES + _UNMAPPED + """
, missed AS (SELECT *, substr(NOME_MUN_RFB, 1, 8) AS prefix FROM exact WHERE cd_mun IS NULL)
SELECT COD_MUN_RFB, UF, cd_mun, UF AS nm_uf_sigla, 'found' AS status FROM exact WHERE cd_mun IS NOT NULL
UNION ALL
SELECT m.COD_MUN_RFB, m.UF, a.cd_mun, a.nm_uf_sigla, CASE WHEN a.cd_mun IS NULL THEN 'no match' ELSE 'fuzzy' END
FROM missed m LEFT JOIN authority a ON contains(upper(a.nm_mun), m.prefix)"""

HEAD_TAIL_SQL = REGISTER_CTES + """
(SELECT 'head' AS part, CNPJ_COMPLETO, CNAE_PRINCIPAL, UF, NOME_MUNICIPIO, CODIGO_IBGE_7 FROM final
 ORDER BY CNPJ_COMPLETO ASC LIMIT 5)
UNION ALL
(SELECT 'tail', CNPJ_COMPLETO, CNAE_PRINCIPAL, UF, NOME_MUNICIPIO, CODIGO_IBGE_7 FROM final
 ORDER BY CNPJ_COMPLETO DESC LIMIT 5)"""

SAMPLE_MISSING_SORTED_SQL = REGISTER_CTES + f"""
SELECT CNPJ_COMPLETO, UF, COD_MUN_RFB, NOME_MUNICIPIO, CODIGO_IBGE_7, MES_COMPETENCIA
FROM gold_contract WHERE {_MISSING_CONTRACT}
ORDER BY UF NULLS LAST, COD_MUN_RFB NULLS LAST, CNPJ_COMPLETO NULLS LAST, NOME_MUNICIPIO NULLS LAST,
  CODIGO_IBGE_7 NULLS LAST, MES_COMPETENCIA NULLS LAST
LIMIT 100"""

KEY_PROFILE_SQL = f"""
SELECT count(*) AS total,
  count(*) FILTER (cod_mun_rfb IS NULL OR {_strip('cod_mun_rfb')} = '') AS blank,
  count(*) FILTER (cod_mun_rfb IS NOT NULL AND length({_strip('cod_mun_rfb')}) < 4) AS short,
  CAST(min(length({_strip('cod_mun_rfb')})) AS INTEGER) AS min_len,
  CAST(max(length({_strip('cod_mun_rfb')})) AS INTEGER) AS max_len
FROM mun_lookup"""

_CAUSES = f"""
, summary AS (
  SELECT cod_mun_rfb, bool_or(uf_ibge IS NOT NULL) AS has_match, list(DISTINCT uf_ibge) FILTER (uf_ibge IS NOT NULL) AS ufs
  FROM master GROUP BY cod_mun_rfb
), labelled AS (
  SELECT g.*, CASE
    WHEN g.UF = 'EX' THEN 'exterior'
    WHEN NOT EXISTS (SELECT 1 FROM lookup l WHERE l.cod_mun_rfb = g.COD_MUN_RFB) THEN 'unknown_code'
    WHEN NOT coalesce(s.has_match, false) THEN 'name_mismatch'
    WHEN NOT coalesce(list_contains(s.ufs, g.UF), false) THEN 'state_mismatch'
    ELSE 'other' END AS cause
  FROM gold_contract g LEFT JOIN summary s ON s.cod_mun_rfb = g.COD_MUN_RFB
  WHERE {_MISSING_CONTRACT}
)"""

CLASSIFY_JOIN_FAILURES_SQL = REGISTER_CTES + _CAUSES + "SELECT cause, count(*) AS rows FROM labelled GROUP BY cause"

TOP_FAILED_CODES_SQL = REGISTER_CTES + _CAUSES + """
SELECT COD_MUN_RFB, UF, cause, count(*) AS rows FROM labelled GROUP BY 1, 2, 3
ORDER BY rows DESC, COD_MUN_RFB ASC NULLS LAST, UF ASC NULLS LAST, cause LIMIT 100"""

COLUMN_COMPLETENESS_SQL = REGISTER_CTES + """
, n AS (SELECT count(*) AS total,
  count(*) FILTER (CNPJ_COMPLETO IS NULL) AS CNPJ_COMPLETO, count(*) FILTER (CNAE_PRINCIPAL IS NULL) AS CNAE_PRINCIPAL,
  count(*) FILTER (CNAE_SECUNDARIO IS NULL) AS CNAE_SECUNDARIO, count(*) FILTER (UF IS NULL) AS UF,
  count(*) FILTER (NOME_MUNICIPIO IS NULL) AS NOME_MUNICIPIO, count(*) FILTER (CODIGO_IBGE_7 IS NULL) AS CODIGO_IBGE_7,
  count(*) FILTER (MES_COMPETENCIA IS NULL) AS MES_COMPETENCIA FROM final)
SELECT column_name, nulls, CASE WHEN total > 0 THEN 1 - nulls / total END AS fill_rate
FROM (UNPIVOT n ON CNPJ_COMPLETO, CNAE_PRINCIPAL, CNAE_SECUNDARIO, UF, NOME_MUNICIPIO, CODIGO_IBGE_7, MES_COMPETENCIA
      INTO NAME column_name VALUE nulls)"""

DEDUP_IMPACT_SQL = REGISTER_CTES + """
SELECT count(*) AS before, count(DISTINCT cnpj_basico) AS after,
  coalesce((count(*) - count(DISTINCT cnpj_basico)) / nullif(count(*), 0), 0.0) AS removed_share FROM gold"""

_STATES = "['AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB','PE','PI','PR','RJ','RN','RO','RR','RS','SC','SE','SP','TO','EX']"

CHECK_ROWS_SQL = REGISTER_CTES + f"""
, v AS (SELECT
  count(*) FILTER (NOT coalesce(regexp_full_match(CNPJ_COMPLETO, '[0-9]{{8}}'), false)) AS key_digits,
  count(*) FILTER (CNPJ_COMPLETO IS NULL) AS key_null,
  count(*) - count(DISTINCT CNPJ_COMPLETO) AS key_unique,
  count(*) FILTER (NOT (coalesce(list_contains({_CODES}, CNAE_PRINCIPAL), false) OR
     list_has_any(string_split(replace(coalesce(CNAE_SECUNDARIO, ''), ' ', ''), ','), {_CODES}))) AS activity,
  count(*) FILTER (NOT coalesce(list_contains({_STATES}, UF), false)) AS uf_valid,
  count(*) FILTER (NOT coalesce(regexp_full_match(MES_COMPETENCIA, '[0-9]{{4}}-(0[1-9]|1[0-2])'), false)) AS month_format,
  count(*) FILTER (CODIGO_IBGE_7 IS NOT NULL AND (CODIGO_IBGE_7 < 1000000 OR CODIGO_IBGE_7 > 9999999)) AS ibge_digits,
  count(*) FILTER (CODIGO_IBGE_7 IS NULL AND coalesce(upper(UF), '') <> 'EX') AS ibge_missing_outside_ex
  FROM final)
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 OR rule = 'ibge_missing_outside_ex' AS passed
FROM (UNPIVOT v ON key_digits, key_null, key_unique, activity, uf_valid, month_format, ibge_digits, ibge_missing_outside_ex
      INTO NAME rule VALUE violations)"""

NULL_BUDGET_GATE_SQL = REGISTER_CTES + """
, n AS (SELECT count(*) AS total,
  count(*) FILTER (nome_municipio_rfb IS NULL AND codigo_ibge_7 IS NULL AND coalesce(uf, '') <> 'EX') AS null_both FROM gold)
SELECT total, null_both, coalesce(100.0 * (total - null_both) / nullif(total, 0), 0.0) AS matched_pct,
  coalesce(100.0 * null_both / nullif(total, 0), 0.0) AS null_pct, null_both <= 184 AS passed,
  CAST(greatest(null_both - 184, 0) AS BIGINT) AS excess FROM n"""

DECODE_TEXT_AUTO_SQL = f"""
SELECT file_path, member_name, line_no, coalesce(try(decode(raw_line)), {_LATIN1}) AS text,
  CASE WHEN try(decode(raw_line)) IS NULL THEN 'latin1' ELSE 'utf-8' END AS encoding
FROM estab_lines"""

PARSE_POSITIONAL_SQL = REGISTER_CTES + """
SELECT file_path, member_name, line_no, CAST(len(f) AS INTEGER) AS n_fields, f[1] AS f0, f[6] AS f5,
  f[12] AS f11, f[13] AS f12, f[20] AS f19, f[21] AS f20 FROM split"""

GATE_MIN_COLUMNS_SQL = REGISTER_CTES + """
SELECT m.file_path, m.member_name, CAST(m.n_fields AS INTEGER) AS n_fields, count(*) AS lines
FROM short_members m JOIN estab_lines e ON e.file_path = m.file_path AND e.member_name = m.member_name
GROUP BY 1, 2, 3"""

SCAN_PERIOD_SQL = f"""
SELECT file_path, member_name, line_no, mes FROM (SELECT *, {_MONTH} AS mes FROM estab_lines) WHERE mes = '2025-03'"""

READ_CODE_LOOKUP_SQL = REGISTER_CTES + "SELECT * FROM lookup"

CONFORM_AUTHORITY_SQL = REGISTER_CTES + "SELECT cd_mun, nm_mun, nm_uf_sigla, ar_mun_2025, name_key FROM authority"

LOAD_EXCEPTIONS_SQL = REGISTER_CTES + "SELECT * FROM exc"

UNION_BATCHES_SQL = REGISTER_CTES + "SELECT file_path, mes_competencia, cnpj_basico, cod_mun_rfb FROM records"

BRANCHES_PER_COMPANY_SQL = REGISTER_CTES + """
, m AS (SELECT cnpj_basico, cnpj_ordem, mes_competencia, bool_or(coalesce(situacao_cadastral = '02', false)) AS active
        FROM records WHERE mes_competencia LIKE '2025-%' AND cnpj_basico IS NOT NULL AND cnpj_ordem IS NOT NULL
        GROUP BY 1, 2, 3),
l AS (SELECT cnpj_basico, cnpj_ordem, arg_max(active, mes_competencia) AS active FROM m GROUP BY 1, 2)
SELECT cnpj_basico, count(*) AS establishments, count(*) FILTER (active) AS active_establishments
FROM l GROUP BY 1 ORDER BY establishments DESC, cnpj_basico ASC LIMIT 100"""

ACTIVITY_BY_STATE_MONTH_SQL = REGISTER_CTES + """
SELECT uf, mes_competencia, cnae_principal, count(*) AS rows, count(DISTINCT cnpj_basico) AS companies
FROM silver GROUP BY 1, 2, 3"""

QUARANTINE_BAD_RECORDS_SQL = REGISTER_CTES + f"""
SELECT file_path, member_name, line_no, rule FROM (
  SELECT file_path, member_name, line_no, 'key_missing' AS rule FROM records WHERE cnpj_basico IS NULL
  UNION ALL SELECT file_path, member_name, line_no, 'key_format' FROM records
    WHERE cnpj_basico IS NOT NULL AND NOT regexp_full_match(cnpj_basico, '[0-9]{{8}}')
  UNION ALL SELECT file_path, member_name, line_no, 'status_missing' FROM records WHERE situacao_cadastral IS NULL
  UNION ALL SELECT file_path, member_name, line_no, 'primary_format' FROM records
    WHERE NOT coalesce(regexp_full_match(cnae_principal, '[0-9]{{7}}'), false)
  UNION ALL SELECT file_path, member_name, line_no, 'uf_invalid' FROM records
    WHERE NOT coalesce(list_contains({_STATES}, upper(uf)), false)
  UNION ALL SELECT file_path, member_name, line_no, 'code_format' FROM records
    WHERE NOT coalesce(regexp_full_match(cod_mun_rfb, '[0-9]{{1,4}}'), false))"""

GEO_MASTER_UNIQUENESS_SQL = REGISTER_CTES + """
SELECT cod_mun_rfb, uf_ibge, count(*) AS rows FROM master WHERE uf_ibge IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

ACCEPTANCE_GOLD_MONTH_SQL = REGISTER_CTES + f"""
, g AS (SELECT CNPJ_COMPLETO, CNAE_PRINCIPAL, CNAE_SECUNDARIO, UF, NOME_MUNICIPIO, CODIGO_IBGE_7, MES_COMPETENCIA
        FROM gold_contract WHERE MES_COMPETENCIA = '2025-01'),
a AS (SELECT count(*) AS total,
  count(*) FILTER (coalesce(list_contains({_CODES}, CNAE_PRINCIPAL), false)) AS primary_matches,
  count(*) FILTER (list_has_any(string_split(replace(coalesce(CNAE_SECUNDARIO, ''), ' ', ''), ','), {_CODES})) AS secondary_matches,
  count(*) FILTER (coalesce(list_contains({_CODES}, CNAE_PRINCIPAL), false) AND
                   list_has_any(string_split(replace(coalesce(CNAE_SECUNDARIO, ''), ' ', ''), ','), {_CODES})) AS both_matches,
  count(*) FILTER (NOME_MUNICIPIO IS NULL OR {_strip('NOME_MUNICIPIO')} = '') AS missing_name,
  count(*) FILTER (CODIGO_IBGE_7 IS NULL) AS missing_code,
  count(DISTINCT MES_COMPETENCIA) AS months, count(*) FILTER (MES_COMPETENCIA = '2025-01') AS in_month FROM g),
d AS (SELECT count(*) AS duplicate_groups FROM (SELECT 1 FROM g GROUP BY CNPJ_COMPLETO, MES_COMPETENCIA HAVING count(*) > 1))
SELECT total, primary_matches, secondary_matches, both_matches, missing_name, missing_code, duplicate_groups,
  true AS schema_ok, months = 1 AND in_month = total AND total > 0 AS period_ok,
  primary_matches + secondary_matches - both_matches = total AS activity_ok,
  CASE WHEN months = 1 AND in_month = total AND total > 0 AND primary_matches + secondary_matches - both_matches = total
        AND missing_name = 0 AND missing_code = 0 THEN 'APROVADO' ELSE 'REVISAR' END AS verdict
FROM a, d"""

EXCEPTION_COVERAGE_SQL = REGISTER_CTES + """
, master0_rows AS (
  SELECT cod_mun_rfb, nome_mun_rfb, 'EX' AS uf_ibge, NULL::INTEGER AS codigo_ibge_7 FROM lookup WHERE cod_mun_rfb = '9707'
  UNION ALL
  SELECT l.cod_mun_rfb, l.nome_mun_rfb, a.nm_uf_sigla, a.cd_mun
  FROM lookup l LEFT JOIN authority a ON strip_accents(upper(l.nome_mun_rfb)) = a.name_key WHERE l.cod_mun_rfb <> '9707'
), master0_one AS (
  SELECT cod_mun_rfb, uf_ibge, min(nome_mun_rfb) AS nome_mun_rfb, min(codigo_ibge_7) AS codigo_ibge_7
  FROM master0_rows WHERE uf_ibge IS NOT NULL GROUP BY 1, 2
), paired AS (
  SELECT g1.cod_mun_rfb, g1.nome_municipio_rfb AS nome1, g1.codigo_ibge_7 AS code1, g0.nome0, g0.code0
  FROM (SELECT *, row_number() OVER (ORDER BY cod_mun_rfb, uf, cnpj_basico, mes_competencia, cnae_principal, cnae_secundario) AS rid FROM gold) g1
  JOIN (SELECT s.cod_mun_rfb, m.nome_mun_rfb AS nome0, m.codigo_ibge_7 AS code0,
               row_number() OVER (ORDER BY s.cod_mun_rfb, s.uf, s.cnpj_basico, s.mes_competencia, s.cnae_principal,
                                  s.cnae_secundario) AS rid
        FROM silver s LEFT JOIN master0_one m ON s.cod_mun_rfb = m.cod_mun_rfb AND s.uf = m.uf_ibge) g0
  ON g1.rid = g0.rid
)
SELECT e.cod_mun_rfb, e.uf_rfb,
  (SELECT count(*) FROM paired p WHERE p.cod_mun_rfb = e.cod_mun_rfb AND p.code1 IS NOT NULL AND p.code0 IS NULL) AS recovered
FROM exc e
UNION ALL
SELECT 'TOTAL', NULL, (SELECT count(*) FROM paired WHERE nome0 IS NULL AND code0 IS NULL)
                    - (SELECT count(*) FROM paired WHERE nome1 IS NULL AND code1 IS NULL)"""

LATE_ARCHIVE_MONTHS_SQL = f"""
WITH a AS (
  SELECT file_path, landed_at, {_MONTH} AS mes FROM landing_files
  WHERE lower(file_path) LIKE '%.zip'
), a2 AS (SELECT * FROM a WHERE mes IS NOT NULL),
late AS (
  SELECT x.* FROM a2 x WHERE EXISTS (SELECT 1 FROM a2 y WHERE y.mes > x.mes AND y.landed_at < x.landed_at)
), lc AS (SELECT file_path, count(*) AS n FROM estab_lines GROUP BY 1)
SELECT l.mes AS mes_competencia, count(*) AS late_archives, min(l.landed_at) AS first_late_landed_at,
  CAST(coalesce(sum(lc.n), 0) AS BIGINT) AS late_lines
FROM late l LEFT JOIN lc ON lc.file_path = l.file_path GROUP BY 1"""

PUBLISH_PARTITIONED_GOLD_SQL = REGISTER_CTES + """
SELECT *, substr(mes_competencia, 1, 4) AS ano, substr(mes_competencia, 6, 2) AS mes FROM gold"""

WRITE_SAMPLE_SQL = REGISTER_CTES + """
SELECT coalesce(CNPJ_COMPLETO, '') AS CNPJ_COMPLETO, coalesce(CNAE_PRINCIPAL, '') AS CNAE_PRINCIPAL,
  coalesce(CNAE_SECUNDARIO, '') AS CNAE_SECUNDARIO, coalesce(UF, '') AS UF, coalesce(NOME_MUNICIPIO, '') AS NOME_MUNICIPIO,
  coalesce(CAST(CODIGO_IBGE_7 AS VARCHAR), '') AS CODIGO_IBGE_7, coalesce(MES_COMPETENCIA, '') AS MES_COMPETENCIA
FROM final ORDER BY CNPJ_COMPLETO LIMIT 100"""

EXPORT_ASSETS_SQL = REGISTER_CTES + """
SELECT 'base' AS asset, count(*) AS row_count FROM final
UNION ALL SELECT 'summary_by_city', count(*) FROM (SELECT DISTINCT UF, NOME_MUNICIPIO, CODIGO_IBGE_7 FROM final)
UNION ALL SELECT 'distribution_by_activity',
  least((SELECT count(DISTINCT CNAE_PRINCIPAL) FROM final), 4) + CASE WHEN (SELECT count(DISTINCT CNAE_PRINCIPAL) FROM final) > 4 THEN 1 ELSE 0 END
UNION ALL SELECT 'distribution_by_state', count(*) FROM (SELECT DISTINCT UF FROM final)
UNION ALL SELECT 'sample', least(count(*), 100) FROM final"""


INGEST_REGISTER_ARCHIVES_SQL = REGISTER_CTES + """
SELECT file_path, member_name, line_no, mes_competencia, cnpj_basico, situacao_cadastral, cnae_principal,
  cnae_secundario, uf, cod_mun_rfb FROM records"""

REJECT_UNREADABLE_ARCHIVES_SQL = """
SELECT file_path, landed_at, 'unreadable' AS reason FROM landing_files
WHERE lower(file_path) LIKE '%.zip' AND file_path NOT IN (SELECT DISTINCT file_path FROM estab_lines)"""

INCREMENTAL_ARCHIVE_INGEST_SQL = BUILD_SILVER_SQL

STREAM_MONTH_COUNTS_SQL = REGISTER_CTES + """
SELECT mes_competencia, count(*) AS silver_rows, count(DISTINCT cnpj_basico) AS companies
FROM silver GROUP BY mes_competencia"""

REGISTER_YEAR_RUN_SQL = DEDUP_FIRST_FINAL_SQL

RERUN_MONTH_IDEMPOTENT_SQL = DEDUP_FIRST_FINAL_SQL

UPSERT_FINAL_BY_COMPANY_SQL = DEDUP_FIRST_FINAL_SQL

MUNICIPALITY_COVERAGE_SQL = REGISTER_CTES + """
, c AS (SELECT CODIGO_IBGE_7 AS cd_mun, count(*) AS n FROM final WHERE CODIGO_IBGE_7 IS NOT NULL GROUP BY 1),
m AS (SELECT a.nm_uf_sigla AS uf, c.n FROM ibge_areas a LEFT JOIN c ON c.cd_mun = a.cd_mun)
SELECT uf, count(*) AS municipalities, count(n) AS covered, count(n) / count(*) AS coverage,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS companies, coalesce(sum(n), 0) / nullif(count(n), 0) AS companies_per_covered
FROM m GROUP BY uf"""

COMPANY_STATE_MOVES_SQL = REGISTER_CTES + """
, f AS (SELECT cnpj_basico, mes_competencia, uf FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_basico, mes_competencia ORDER BY uf NULLS LAST,
      cod_mun_rfb NULLS LAST, cnae_principal NULLS LAST, cnae_secundario NULLS LAST) AS rn
    FROM gold WHERE cnpj_basico IS NOT NULL) WHERE rn = 1),
p AS (SELECT lag(uf) OVER w AS from_uf, uf AS to_uf, lag(mes_competencia) OVER w AS prev
      FROM f WINDOW w AS (PARTITION BY cnpj_basico ORDER BY mes_competencia))
SELECT from_uf, to_uf, count(*) AS moves FROM p WHERE prev IS NOT NULL AND from_uf IS DISTINCT FROM to_uf GROUP BY 1, 2"""

SECONDARY_CODE_PROFILE_SQL = REGISTER_CTES + f"""
, t AS (SELECT CNPJ_COMPLETO, CNAE_PRINCIPAL,
          list_distinct(string_split(replace(coalesce(CNAE_SECUNDARIO, ''), ' ', ''), ',')) AS tokens FROM final),
c AS (SELECT t.*, code FROM t, unnest({_CODES}) AS u(code)
      WHERE t.CNAE_PRINCIPAL = code OR list_contains(t.tokens, code))
SELECT code, count(*) FILTER (CNAE_PRINCIPAL = code AND NOT list_contains(tokens, code)) AS primary_only,
  count(*) FILTER (CNAE_PRINCIPAL IS DISTINCT FROM code AND list_contains(tokens, code)) AS secondary_only,
  count(*) FILTER (CNAE_PRINCIPAL = code AND list_contains(tokens, code)) AS both
FROM c GROUP BY code"""

_HELD = "list_distinct(list_append(string_split(replace(coalesce(cnae_secundario, ''), ' ', ''), ','), cnae_principal))"

ACTIVITY_ENTRIES_BY_CODE_SQL = REGISTER_CTES + f"""
, h AS (SELECT DISTINCT cnpj_basico, CAST(right(mes_competencia, 2) AS INTEGER) AS m, code
        FROM (SELECT *, unnest({_HELD}) AS code FROM silver)),
k AS (SELECT m, code FROM range(2, 13) AS r(m), unnest({_CODES}) AS u(code))
SELECT '2025-' || lpad(CAST(k.m AS VARCHAR), 2, '0') AS mes_competencia, k.code AS cnae,
  (SELECT count(*) FROM h WHERE h.m = k.m AND h.code = k.code) AS present,
  (SELECT count(*) FROM h ANTI JOIN h b ON b.cnpj_basico = h.cnpj_basico AND b.code = h.code AND b.m = h.m - 1
   WHERE h.m = k.m AND h.code = k.code) AS entered,
  (SELECT count(*) FROM h ANTI JOIN h b ON b.cnpj_basico = h.cnpj_basico AND b.code = h.code AND b.m = h.m + 1
   WHERE h.m = k.m - 1 AND h.code = k.code) AS "left"
FROM k"""

STATUS_REASON_PROFILE_SQL = REGISTER_CTES + """
SELECT mes_competencia, situacao_cadastral, motivo_situacao, count(*) AS records,
  count(DISTINCT concat_ws('|', coalesce(cnpj_basico, '-'), coalesce(cnpj_ordem, '-'), coalesce(cnpj_dv, '-'))) AS establishments
FROM records WHERE mes_competencia LIKE '2025-%' AND situacao_cadastral IS DISTINCT FROM '02' GROUP BY 1, 2, 3"""

ACTIVITY_PAIRS_SQL = REGISTER_CTES + f"""
, h AS (SELECT DISTINCT cnpj_basico, code FROM (SELECT cnpj_basico, unnest({_HELD}) AS code FROM silver)
        WHERE regexp_full_match(code, '[0-9]{{7}}')),
n AS (SELECT code, count(*) AS n FROM h GROUP BY code),
p AS (SELECT a.code, b.code AS other_code, count(*) AS companies FROM h a JOIN h b ON a.cnpj_basico = b.cnpj_basico
      WHERE a.code <> b.code AND list_contains({_CODES}, a.code) GROUP BY 1, 2)
SELECT p.code, other_code, companies, companies / a.n AS share,
  companies / a.n / (b.n / (SELECT count(DISTINCT cnpj_basico) FROM silver)) AS lift
FROM p JOIN n a ON a.code = p.code JOIN n b ON b.code = p.other_code"""

ESTABLISHMENT_HISTORY_SQL = REGISTER_CTES + f"""
, v AS (SELECT DISTINCT cnpj_basico, cnpj_ordem, cnpj_dv, mes_competencia, situacao_cadastral, cnae_principal,
          replace(cnae_secundario, ' ', '') AS cnae_secundario, upper(uf) AS uf, {_zfill('cod_mun_rfb')} AS cod_mun_rfb
        FROM records WHERE mes_competencia LIKE '2025-%' AND cnpj_basico IS NOT NULL AND cnpj_ordem IS NOT NULL
          AND cnpj_dv IS NOT NULL),
m AS (SELECT *, row_number() OVER e AS i,
        row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv, situacao_cadastral, cnae_principal,
          cnae_secundario, uf, cod_mun_rfb ORDER BY mes_competencia) AS j,
        max(mes_competencia) OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv) AS latest
      FROM (SELECT * FROM v QUALIFY count(*) OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv, mes_competencia) = 1)
      WINDOW e AS (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY mes_competencia))
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, min(mes_competencia) AS valid_from, max(mes_competencia) AS valid_to,
  count(*) AS months, situacao_cadastral, cnae_principal, cnae_secundario, uf, cod_mun_rfb,
  max(mes_competencia) = any_value(latest) AS is_current
FROM m GROUP BY cnpj_basico, cnpj_ordem, cnpj_dv, situacao_cadastral, cnae_principal, cnae_secundario, uf, cod_mun_rfb, i - j"""

STATE_CONFLICT_CORRECTIONS_SQL = REGISTER_CTES + """
, c AS (SELECT cod_mun_rfb, count(*) AS candidates, list(uf_ibge) AS states, min(uf_ibge) AS uf_ibge,
          min(codigo_ibge_7) AS codigo_ibge_7 FROM master WHERE uf_ibge IS NOT NULL GROUP BY 1)
SELECT g.cod_mun_rfb, g.uf AS uf_rfb, count(*) AS rows, count(DISTINCT cnpj_basico) AS companies,
  any_value(candidates) AS candidates, CASE WHEN any_value(candidates) = 1 THEN min(c.uf_ibge) END AS uf_ibge,
  CASE WHEN any_value(candidates) = 1 THEN min(c.codigo_ibge_7) END AS codigo_ibge_7
FROM gold g JOIN c ON c.cod_mun_rfb = g.cod_mun_rfb
WHERE g.uf IS DISTINCT FROM 'EX' AND (g.uf IS NULL OR NOT list_contains(c.states, g.uf)) GROUP BY 1, 2"""

FINAL_BY_ESTABLISHMENT_SQL = REGISTER_CTES + f"""
, e AS (SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS number, cnae_principal, cnae_secundario, upper(uf) AS uf,
          {_zfill('cod_mun_rfb')} AS cod_mun_rfb, mes_competencia
        FROM records WHERE mes_competencia LIKE '2025-%' AND situacao_cadastral = '02' AND ({_PRIMARY} OR {_SECONDARY})
          AND regexp_full_match(cnpj_basico, '[0-9]{{8}}') AND regexp_full_match(cnpj_ordem, '[0-9]{{4}}')
          AND regexp_full_match(cnpj_dv, '[0-9]{{2}}'))
SELECT number, cnae_principal, cnae_secundario, e.uf, m.nome_mun_rfb, m.codigo_ibge_7, mes_competencia
FROM e LEFT JOIN master_one m ON m.cod_mun_rfb = e.cod_mun_rfb AND m.uf_ibge = e.uf
QUALIFY row_number() OVER (PARTITION BY number ORDER BY mes_competencia NULLS LAST, e.uf NULLS LAST,
  e.cod_mun_rfb NULLS LAST, cnae_principal NULLS LAST, cnae_secundario NULLS LAST) = 1"""

# Each company's row after every merge, from all rows merged until then.
_AFTER_MERGES = """
, merges AS (SELECT unnest(range(1, 13)) AS release),
steps AS (SELECT *, {step} AS step FROM gold WHERE cnpj_basico IS NOT NULL),
tables AS (SELECT m.release, s.cnpj_basico, cnae_principal, cnae_secundario, uf, nome_municipio_rfb, codigo_ibge_7, mes_competencia
  FROM merges m JOIN steps s ON s.step <= m.release
  QUALIFY row_number() OVER (PARTITION BY m.release, s.cnpj_basico ORDER BY mes_competencia {order} NULLS LAST, uf NULLS LAST,
    cod_mun_rfb NULLS LAST, cnae_principal NULLS LAST, cnae_secundario NULLS LAST) = 1)"""

PUBLISH_CHANGE_FEED_SQL = REGISTER_CTES + _AFTER_MERGES.format(
    order="", step="CASE right(mes_competencia, 2) WHEN '01' THEN 1 WHEN '02' THEN 12 ELSE CAST(right(mes_competencia, 2) AS INT) - 1 END") + """
SELECT CAST(t.release AS INT) AS release, CASE WHEN b.cnpj_basico IS NULL THEN 'added' ELSE 'replaced' END AS change, t.cnpj_basico,
  t.cnae_principal, t.cnae_secundario, t.uf, t.nome_municipio_rfb, t.codigo_ibge_7, t.mes_competencia
FROM tables t LEFT JOIN tables b ON b.release = t.release - 1 AND b.cnpj_basico = t.cnpj_basico
WHERE b.cnpj_basico IS NULL OR (t.cnae_principal, t.cnae_secundario, t.uf, t.nome_municipio_rfb, t.codigo_ibge_7, t.mes_competencia)
  IS DISTINCT FROM (b.cnae_principal, b.cnae_secundario, b.uf, b.nome_municipio_rfb, b.codigo_ibge_7, b.mes_competencia)"""

MAINTAIN_CITY_SUMMARY_SQL = REGISTER_CTES + _AFTER_MERGES.format(
    order="DESC", step="CAST(right(mes_competencia, 2) AS INT)") + """
, cities AS (SELECT release, cnpj_basico, {'u': uf, 'n': nome_municipio_rfb, 'c': codigo_ibge_7} AS city FROM tables),
moves AS (
  SELECT t.release, t.city, 1 AS gained, 0 AS lost FROM cities t LEFT JOIN cities b ON b.release = t.release - 1 AND b.cnpj_basico = t.cnpj_basico
  WHERE b.cnpj_basico IS NULL OR b.city IS DISTINCT FROM t.city
  UNION ALL
  SELECT t.release, b.city, 0, 1 FROM cities t JOIN cities b ON b.release = t.release - 1 AND b.cnpj_basico = t.cnpj_basico
  WHERE b.city IS DISTINCT FROM t.city),
summed AS (SELECT release, city, sum(gained) AS gained, sum(lost) AS lost FROM moves GROUP BY ALL),
held AS (SELECT release, city, count(*) AS companies FROM cities GROUP BY ALL)
SELECT '2025-' || lpad(CAST(s.release AS VARCHAR), 2, '0'), s.city.u, s.city.n, s.city.c, CAST(gained AS BIGINT), CAST(lost AS BIGINT),
  coalesce(companies, 0)
FROM summed s LEFT JOIN held h ON h.release = s.release AND h.city IS NOT DISTINCT FROM s.city"""

COMPANY_OUTCOMES_SQL = REGISTER_CTES + f"""
, every AS (
  SELECT month, m.file_path IS NOT NULL AS short, {_clean('f[1]')} AS cnpj_basico,
    {_clean('f[12]')} AS cnae_principal, {_clean('f[13]')} AS cnae_secundario
  FROM (SELECT *, {_MONTH} AS month FROM split) s
  LEFT JOIN short_members m ON s.file_path = m.file_path AND s.member_name = m.member_name)
SELECT cnpj_basico, CASE WHEN cnpj_basico IN (SELECT CNPJ_COMPLETO FROM final) THEN 'published'
  WHEN bool_or(coalesce(month LIKE '2025-%', false) AND NOT short AND ({_PRIMARY} OR {_SECONDARY})) THEN 'inactive'
  WHEN bool_or(coalesce(month LIKE '2025-%', false) AND NOT short) THEN 'other_activity'
  WHEN bool_or(coalesce(month LIKE '2025-%', false)) THEN 'skipped_file' ELSE 'other_period' END,
  count(*), min(month), max(month)
FROM every WHERE cnpj_basico IS NOT NULL GROUP BY cnpj_basico"""

# Establishments with all their records of their latest month.
_LATEST_RECORDS = f"""
, own AS (
  SELECT {_MONTH} AS month, {_clean('f[1]')} AS cnpj_basico, {_clean('f[2]')} AS branch, {_clean('f[3]')} AS digits, {_clean('f[4]')} AS kind,
    {_clean('f[6]')} AS status, {_clean('f[11]')} AS opened, {_clean('f[12]')} AS cnae_principal, {_clean('f[13]')} AS cnae_secundario,
    upper({_clean('f[20]')}) AS uf, {_zfill(_clean('f[21]'))} AS cod_mun_rfb
  FROM split s ANTI JOIN short_members m ON s.file_path = m.file_path AND s.member_name = m.member_name),
latest AS (SELECT * FROM own WHERE month LIKE '2025-%' AND cnpj_basico IS NOT NULL AND branch IS NOT NULL AND digits IS NOT NULL
  QUALIFY month = max(month) OVER (PARTITION BY cnpj_basico, branch, digits))"""

OPENINGS_BY_ACTIVITY_SQL = REGISTER_CTES + _LATEST_RECORDS + f"""
, one AS (SELECT cnpj_basico, branch, digits, min({{'s': status, 'p': cnae_principal, 'o': opened}}) AS v FROM latest GROUP BY ALL
  HAVING count(DISTINCT {{'s': status, 'p': cnae_principal, 'o': opened}}) = 1)
SELECT v.p, CAST(CASE WHEN regexp_full_match(v.o, '[0-9]{{8}}') THEN year(try_strptime(v.o, '%Y%m%d')) END AS INT) AS start_year,
  count(*), count(*) FILTER (v.s = '02')
FROM one WHERE list_contains({_CODES}, v.p) GROUP BY ALL"""

BRANCH_NETWORK_SQL = REGISTER_CTES + _LATEST_RECORDS + f"""
, states AS (SELECT DISTINCT cnpj_basico, branch, digits, status, kind, cnae_principal, cnae_secundario, uf, cod_mun_rfb FROM latest),
one AS (SELECT * FROM states QUALIFY count(*) OVER (PARTITION BY cnpj_basico, branch, digits) = 1),
placed AS (SELECT o.*, m.codigo_ibge_7 AS city FROM one o JOIN master_one m ON o.cod_mun_rfb = m.cod_mun_rfb AND o.uf = m.uf_ibge
  WHERE o.status = '02' AND m.codigo_ibge_7 IS NOT NULL)
SELECT h.city, b.city, count(DISTINCT (b.cnpj_basico, b.branch, b.digits)), count(DISTINCT b.cnpj_basico)
FROM placed h JOIN (SELECT * FROM placed WHERE kind = '2' AND ({_PRIMARY} OR {_SECONDARY})) b ON h.cnpj_basico = b.cnpj_basico
WHERE h.kind = '1' GROUP BY ALL"""
