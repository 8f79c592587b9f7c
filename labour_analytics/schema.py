"""Schemas, category labels and fixed parameters of the labour-force survey.

Category values are stored as ``"<code> - <label>"`` strings and are always
compared whole: case, spacing and accents count.  Nothing here is inferred from
data; every reader uses these fixed schemas.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import types as T

# The 17 survey columns, in file order.  Delimited files bind fields to these
# columns by position, whatever their header says.
RESPONDENTS_SCHEMA = T.StructType(
    [
        T.StructField("id_persona", T.DecimalType(26, 0)),
        T.StructField("anio", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
        T.StructField("provincia", T.StringType()),
        T.StructField("canton", T.IntegerType()),
        T.StructField("area", T.StringType()),
        T.StructField("genero", T.StringType()),
        T.StructField("edad", T.IntegerType()),
        T.StructField("estado_civil", T.StringType()),
        T.StructField("nivel_de_instruccion", T.StringType()),
        T.StructField("etnia", T.StringType()),
        T.StructField("ingreso_laboral", T.IntegerType()),
        T.StructField("condicion_actividad", T.StringType()),
        T.StructField("sectorizacion", T.StringType()),
        T.StructField("grupo_ocupacion", T.StringType()),
        T.StructField("rama_actividad", T.StringType()),
        T.StructField("factor_expansion", T.DoubleType()),
    ]
)
SURVEY_COLUMNS = RESPONDENTS_SCHEMA.fieldNames()

CANTONS_SCHEMA = T.StructType(
    [T.StructField("idCanton", T.IntegerType()), T.StructField("cantones", T.StringType())]
)

PROVINCES_SCHEMA = T.StructType(
    [
        T.StructField("codigo_provincia", T.StringType()),
        T.StructField("nombre_provincia", T.StringType()),
    ]
)

CODEBOOK_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("etiqueta", T.StringType()),
        T.StructField("orden", T.IntegerType()),
    ]
)

SURVEY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("id_linea", T.LongType()),
        T.StructField("archivo", T.StringType()),
        T.StructField("num_linea", T.IntegerType()),
        T.StructField("recibido", T.TimestampType()),
        T.StructField("texto", T.StringType()),
    ]
)

# Columns of the prepared analysis table: the survey columns without the canton
# code, with the canton name appended.
PREPARED_COLUMNS = [c for c in SURVEY_COLUMNS if c != "canton"] + ["cantones"]

# Key of one respondent in one survey wave.
WAVE_KEY = ["id_persona", "anio", "mes"]

# Category columns whose values must be codebook labels.
CATEGORY_COLUMNS = [
    "area",
    "genero",
    "estado_civil",
    "nivel_de_instruccion",
    "etnia",
    "condicion_actividad",
    "sectorizacion",
    "grupo_ocupacion",
    "rama_actividad",
]

# Numeric columns of a delivery line, parsed strictly.
INTEGER_COLUMNS = ["anio", "mes", "canton", "edad", "ingreso_laboral"]

# Province codes and names, as the survey decodes them.
PROVINCE_NAMES = {
    "01": "Azuay",
    "02": "Bolivar",
    "03": "Cañar",
    "04": "Carchi",
    "05": "Cotopaxi",
    "06": "Chimborazo",
    "07": "El Oro",
    "08": "Esmeraldas",
    "09": "Guayas",
    "10": "Imbabura",
    "11": "Loja",
    "12": "Los Rios",
    "13": "Manabi",
    "14": "Morona Santiago",
    "15": "Napo",
    "16": "Pastaza",
    "17": "Pichincha",
    "18": "Tungurahua",
    "19": "Zamora Chinchipe",
    "20": "Galapagos",
    "21": "Sucumbios",
    "22": "Orellana",
    "23": "Santo Domingo de los Tsachilas",
    "24": "Santa Elena",
}

# Province code of the non-delimited zone; it has no name and is kept as is.
NON_DELIMITED_ZONE = "90"

# Activity status labels, in code order.  Codes 1-6 are employment, 7 and 8
# unemployment.
ADEQUATE = "1 - Empleo Adecuado/Pleno"
UNDEREMPLOYED_TIME = "2 - Subempleo por insuficiencia de tiempo de trabajo"
UNDEREMPLOYED_INCOME = "3 - Subempleo por insuficiencia de ingresos"
OTHER_NOT_FULL = "4 - Otro empleo no pleno"
UNPAID = "5 - Empleo no remunerado"
UNCLASSIFIED_EMPLOYMENT = "6 - Empleo no clasificado"
OPEN_UNEMPLOYMENT = "7 - Desempleo abierto"
HIDDEN_UNEMPLOYMENT = "8 - Desempleo oculto"
STATUS_LABELS = [
    ADEQUATE,
    UNDEREMPLOYED_TIME,
    UNDEREMPLOYED_INCOME,
    OTHER_NOT_FULL,
    UNPAID,
    UNCLASSIFIED_EMPLOYMENT,
    OPEN_UNEMPLOYMENT,
    HIDDEN_UNEMPLOYMENT,
]
UNEMPLOYED_LABELS = [OPEN_UNEMPLOYMENT, HIDDEN_UNEMPLOYMENT]
UNDEREMPLOYED_LABELS = [UNDEREMPLOYED_TIME, UNDEREMPLOYED_INCOME]
# Output column names of the status cross-tabulation, one per label above.
STATUS_COLUMNS = [
    "cond_1_adecuado",
    "cond_2_subempleo_tiempo",
    "cond_3_subempleo_ingresos",
    "cond_4_otro_no_pleno",
    "cond_5_no_remunerado",
    "cond_6_no_clasificado",
    "cond_7_desempleo_abierto",
    "cond_8_desempleo_oculto",
]

# Employment sector labels.  A NULL sector marks the unemployed.
FORMAL = "1 - Sector Formal"
INFORMAL = "2 - Sector Informal"
DOMESTIC = "3 - Empleo Doméstico"
UNCLASSIFIED_SECTOR = "4 - No Clasificados por Sector"
SECTOR_LABELS = [FORMAL, INFORMAL, DOMESTIC, UNCLASSIFIED_SECTOR]
# Output column names of the sector cross-tabulation: NULL sector first.
SECTOR_NULL_COLUMN = "sector_null"
SECTOR_COLUMNS = [
    "sector_1_formal",
    "sector_2_informal",
    "sector_3_domestico",
    "sector_4_no_clasificado",
]

# Ethnic group labels, their short printed names and cross-tabulation columns.
ETHNIC_LABELS = [
    "1 - Indígena",
    "2 - Afroecuatoriano",
    "3 - Negro",
    "4 - Mulato",
    "5 - Montubio",
    "6 - Mestizo",
    "7 - Blanco",
    "8 - Otro",
]
ETHNIC_SHORT_NAMES = [
    "Indigena",
    "Afroecuatoriano",
    "Negro",
    "Mulato",
    "Montubio",
    "Mestizo",
    "Blanco",
    "Otro",
]
ETHNIC_COLUMNS = [
    "etnia_1_indigena",
    "etnia_2_afroecuatoriano",
    "etnia_3_negro",
    "etnia_4_mulato",
    "etnia_5_montubio",
    "etnia_6_mestizo",
    "etnia_7_blanco",
    "etnia_8_otro",
]

# Area and gender labels.
URBAN = "1 - Urbana"
RURAL = "2 - Rural"
MALE = "1 - Hombre"
FEMALE = "2 - Mujer"
GENDER_LABELS = [MALE, FEMALE]
GENDER_COLUMNS = ["genero_1_hombre", "genero_2_mujer"]

# Education level of a literacy centre, and the agriculture industry label.
LITERACY_CENTRE = "02 - Centro de alfabetización"
AGRICULTURE = "01 - A. Agricultura, ganadería caza y silvicultura y pesca"

# Income reported as 999999 means "no answer".
INCOME_SENTINEL = 999999

# Age bands, inclusive; the last one is open-ended.
AGE_BANDS = [("15-30", 15, 30), ("31-50", 31, 50), ("51-70", 51, 70), ("71+", 71, None)]

# Default parameters of the analyses.
DEFAULT_YEAR = 2019
DEFAULT_YEARS = (2015, 2017, 2019)
DEFAULT_PROVINCE = "Loja"
MINIMUM_WORKING_AGE = 15
MINOR_AGES = (15, 17)
YOUTH_AGES = (15, 24)


def column_name_for(label: str) -> str:
    """Column name for a category label: lower case, accents dropped, spaces as underscores."""
    plain = unicodedata.normalize("NFKD", label).encode("ascii", "ignore").decode("ascii")
    return plain.lower().replace(" ", "_")


def province_pivot_values() -> list[tuple[str, str]]:
    """(name, column) for the 24 provinces, in binary string order of the names."""
    return [(name, column_name_for(name)) for name in sorted(PROVINCE_NAMES.values())]
