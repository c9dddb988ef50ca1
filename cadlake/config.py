"""Business constants and record layout, kept as parameters of the operators."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Target activity codes (7-digit CNAE) of the logistics selection.
ACTIVITY_CODES: tuple[str, ...] = (
    "5211701", "5211702", "5211799", "5250801", "5250802", "5250803",
    "5250804", "5310501", "5320201", "5320202", "4930201",
)

# Registration status meaning "active".
ACTIVE_STATUS = "02"

# The register's municipality codes are four characters wide.
MUNICIPALITY_CODE_WIDTH = 4

# The 27 federative units, plus EX for establishments abroad.
STATES: tuple[str, ...] = (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS",
    "MT", "PA", "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC",
    "SE", "SP", "TO", "EX",
)

# Abroad: register municipality code, state and name; it has no official code.
ABROAD_CODE = "9707"
ABROAD_STATE = "EX"
ABROAD_NAME = "EXTERIOR"

# Rows allowed to miss both municipality name and official code.
NULL_BUDGET = 184

# Characters of a name used to search official names by substring.
FUZZY_PREFIX_LENGTH = 8

# A record of the register has this many ';'-separated fields.
MIN_FIELDS = 30


@dataclass(frozen=True)
class RegisterLayout:
    """0-based positions of the fields the pipeline uses in a raw record."""

    cnpj_basico: int = 0
    cnpj_ordem: int = 1
    cnpj_dv: int = 2
    matriz_filial: int = 3
    situacao_cadastral: int = 5
    motivo_situacao: int = 7
    data_inicio: int = 10
    cnae_principal: int = 11
    cnae_secundario: int = 12
    uf: int = 19
    cod_mun_rfb: int = 20
    min_fields: int = MIN_FIELDS

    def positions(self, names: tuple[str, ...]) -> dict[str, int]:
        return {n: getattr(self, n) for n in names}


# Columns a parsed record carries, in order.
RECORD_FIELDS: tuple[str, ...] = (
    "cnpj_basico", "situacao_cadastral", "cnae_principal", "cnae_secundario",
    "uf", "cod_mun_rfb",
)


@dataclass(frozen=True)
class Rules:
    """Selection rules of Silver and the geography checks."""

    codes: tuple[str, ...] = ACTIVITY_CODES
    active_status: str = ACTIVE_STATUS
    code_width: int = MUNICIPALITY_CODE_WIDTH
    states: tuple[str, ...] = STATES
    abroad_code: str = ABROAD_CODE
    abroad_state: str = ABROAD_STATE
    null_budget: int = NULL_BUDGET
    exempt_states: tuple[str, ...] = (ABROAD_STATE,)
    layout: RegisterLayout = field(default_factory=RegisterLayout)


DEFAULT_RULES = Rules()

SILVER_COLUMNS: tuple[str, ...] = (
    "cnpj_basico", "cnae_principal", "cnae_secundario", "cod_mun_rfb", "uf",
    "mes_competencia",
)

GOLD_COLUMNS: tuple[str, ...] = (
    "cnpj_basico", "cnae_principal", "cnae_secundario", "uf", "cod_mun_rfb",
    "nome_municipio_rfb", "codigo_ibge_7", "mes_competencia",
)

# The published seven-column contract of the final table.
FINAL_CONTRACT = T.StructType([
    T.StructField("CNPJ_COMPLETO", T.StringType()),
    T.StructField("CNAE_PRINCIPAL", T.StringType()),
    T.StructField("CNAE_SECUNDARIO", T.StringType()),
    T.StructField("UF", T.StringType()),
    T.StructField("NOME_MUNICIPIO", T.StringType()),
    T.StructField("CODIGO_IBGE_7", T.IntegerType()),
    T.StructField("MES_COMPETENCIA", T.StringType()),
])

EXCEPTION_SCHEMA = T.StructType([
    T.StructField("cod_mun_rfb", T.StringType()),
    T.StructField("uf_rfb", T.StringType()),
    T.StructField("codigo_ibge_7", T.IntegerType()),
    T.StructField("uf_ibge", T.StringType()),
    T.StructField("nome_municipio_ibge", T.StringType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw_line", T.BinaryType()),
])
