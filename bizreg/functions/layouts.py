"""Fixed layouts of the registry feed and the constants the build depends on.

Every delivery file is a headerless, positional CSV whose layout is chosen by
the entity token in its file name.  The layouts below are the typed column
lists of the ten entities, in file order; all fields are nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

CURRENT_SNAPSHOT = "2402"
PREVIOUS_SNAPSHOT = "2401"
UNTAGGED = "untagged"

_B, _S, _I, _L, _D, _STR = (
    T.ByteType(),
    T.ShortType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.StringType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ESTABLISHMENTS = _struct(
    ("company_id", _L),
    ("branch_no", _S),
    ("check_digits", _S),
    ("head_office_flag", _B),
    ("trade_name", _STR),
    ("status_code", _B),
    ("status_date", _I),
    ("status_reason_code", _S),
    ("foreign_city", _STR),
    ("country", _STR),
    ("start_date", _I),
    ("activity_code", _I),
    ("secondary_activity_code", _I),
    ("street_type", _STR),
    ("street_name", _STR),
    ("street_no", _I),
    ("address_extra", _STR),
    ("district", _STR),
    ("postal_code", _I),
    ("state", _STR),
    ("municipality_code", _I),
    ("area_code_1", _S),
    ("phone_1", _I),
    ("area_code_2", _S),
    ("phone_2", _I),
    ("fax_area_code", _S),
    ("fax", _I),
    ("email", _STR),
    ("special_status", _STR),
    ("special_status_date", _I),
)

COMPANIES = _struct(
    ("company_id", _L),
    ("legal_name", _STR),
    ("legal_nature_code", _I),
    ("officer_qualification_code", _S),
    ("share_capital", _D),
    ("size_code", _S),
    ("federative_entity", _STR),
)

PARTNERS = _struct(
    ("company_id", _L),
    ("partner_kind", _B),
    ("partner_name", _STR),
    ("partner_tax_id", _L),
    ("qualification_code", _S),
    ("entry_date", _I),
    ("country_code", _S),
    ("representative_tax_id", _L),
    ("representative_name", _STR),
    ("representative_qualification_code", _S),
    ("age_band_code", _S),
)

TAX_REGIME = _struct(
    ("company_id", _STR),
    ("simples_flag", _STR),
    ("simples_start_date", _STR),
    ("simples_end_date", _STR),
    ("mei_flag", _STR),
    ("mei_start_date", _STR),
    ("mei_end_date", _STR),
)

MUNICIPALITIES = _struct(("municipality_code", _S), ("municipality_name", _STR))
ACTIVITIES = _struct(("activity_code", _I), ("activity_name", _STR))
LEGAL_NATURES = _struct(("legal_nature_code", _S), ("legal_nature_name", _STR))
COUNTRIES = _struct(("country_code", _S), ("country_name", _STR))
QUALIFICATIONS = _struct(("qualification_code", _S), ("qualification_name", _STR))
STATUS_REASONS = _struct(("status_reason_code", _S), ("status_reason_name", _STR))

LAYOUTS: dict[str, T.StructType] = {
    "establishments": ESTABLISHMENTS,
    "companies": COMPANIES,
    "partners": PARTNERS,
    "tax_regime": TAX_REGIME,
    "municipalities": MUNICIPALITIES,
    "activities": ACTIVITIES,
    "legal_natures": LEGAL_NATURES,
    "countries": COUNTRIES,
    "qualifications": QUALIFICATIONS,
    "status_reasons": STATUS_REASONS,
}

# File-name tokens of the feed and the entity each one carries.
TOKEN_TO_ENTITY: dict[str, str] = {
    "ESTABELECIMENTOS": "establishments",
    "EMPRESAS": "companies",
    "SOCIOS": "partners",
    "SIMPLES": "tax_regime",
    "MUNICIPIOS": "municipalities",
    "CNAES": "activities",
    "NATUREZAS": "legal_natures",
    "PAISES": "countries",
    "QUALIFICACOES": "qualifications",
    "MOTIVOS": "status_reasons",
}

ENTITY_TABLES = ("establishments", "companies", "partners", "tax_regime")
LOOKUP_TABLES = (
    "municipalities",
    "activities",
    "legal_natures",
    "countries",
    "qualifications",
    "status_reasons",
)
# Code and label column of each lookup.
LOOKUP_COLUMNS: dict[str, tuple[str, str]] = {
    name: (LAYOUTS[name].fieldNames()[0], LAYOUTS[name].fieldNames()[1]) for name in LOOKUP_TABLES
}

# Entities a registry build reads; a snapshot missing any of them cannot be built.
BUILD_INPUTS = (
    "establishments",
    "companies",
    "tax_regime",
    "partners",
    "municipalities",
    "activities",
    "legal_natures",
)

# Columns each cleaned entity keeps before its repeated rows are removed.
ESTABLISHMENT_COLUMNS = [
    "company_id",
    "branch_no",
    "check_digits",
    "trade_name",
    "status_code",
    "status_date",
    "status_reason_code",
    "start_date",
    "activity_code",
    "postal_code",
    "street_no",
    "state",
    "municipality_code",
    "area_code_1",
    "phone_1",
    "email",
]
COMPANY_COLUMNS = ["company_id", "legal_name", "size_code", "legal_nature_code"]
TAX_REGIME_COLUMNS = ["company_id", "simples_flag", "mei_flag"]
PARTNER_COLUMNS = ["company_id", "partner_name", "partner_tax_id", "qualification_code"]

WIDE_COLUMNS = ESTABLISHMENT_COLUMNS + [
    "legal_name",
    "size_code",
    "legal_nature_code",
    "simples_flag",
    "mei_flag",
    "municipality_name",
    "activity_name",
]
MAILING_COLUMNS = [
    c
    for c in WIDE_COLUMNS
    if c not in ("status_code", "status_reason_code", "municipality_code", "legal_nature_code")
]

# Legal natures of private businesses that the wide table keeps (48 codes).
ALLOWED_LEGAL_NATURES = (
    0, 1252, 1260, 1279, 2038, 2046, 2054, 2062, 2070, 2089, 2097, 2100, 2127, 2135, 2143, 2151,
    2160, 2178, 2194, 2216, 2224, 2232, 2240, 2259, 2267, 2275, 2283, 2291, 2305, 2313, 2321, 2330,
    2348, 3069, 3077, 3085, 3115, 3131, 3204, 3212, 3247, 3328, 3999, 4014, 4120, 5010, 5037, 8885,
)

# Company size labels (code, label).
COMPANY_SIZES = (
    (0, "NÃO INFORMADO"),
    (1, "MICRO EMPRESA"),
    (3, "EMPRESA DE PEQUENO PORTE"),
    (5, "DEMAIS"),
)

# Registration status labels (code, label).
REGISTRATION_STATUSES = (
    (1, "NULA"),
    (2, "ATIVA"),
    (3, "SUSPENSA"),
    (4, "INAPTA"),
    (8, "BAIXADA"),
)

ACTIVE_STATUS = 2
CLOSED_STATUS = 8
RANKING_SIZE = 50

# Declared lengths of the published string columns.
VARCHAR_LENGTHS: dict[str, int] = {
    "trade_name": 200,
    "email": 200,
    "legal_name": 200,
    "activity_name": 200,
    "partner_name": 200,
    "municipality_name": 100,
    "state": 2,
    "simples_flag": 1,
    "mei_flag": 1,
}


def table_schema(entity: str) -> T.StructType:
    """Stored schema of an entity dataset: its layout plus snapshot and load time.

    Each call returns a schema of its own, as ``StructType.add`` changes the
    schema that it is called on.
    """
    layout = LAYOUTS[entity]
    if entity in ENTITY_TABLES:
        return T.StructType(
            list(layout.fields)
            + [
                T.StructField("snapshot", _STR, True),
                T.StructField("landed_at", T.TimestampType(), True),
            ]
        )
    return T.StructType(list(layout.fields))
