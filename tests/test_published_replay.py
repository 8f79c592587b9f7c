"""Replaying published result tables.

Each published count is expanded into that many survey rows (in Spark), the
analysis runs on them, and the published table and its quoted percentages
must come back.  This pins layout, NULL handling and denominators.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from labour_analytics import schema as S
from labour_analytics.plans import analyses as A

YEARS = [2015, 2016, 2017, 2018, 2019]

# Respondents per year and activity status, in code order.
STATUS_BY_YEAR = [
    [55850, 41840, 53915, 46591, 45980],
    [14245, 15794, 21813, 16792, 17886],
    [3525, 3828, 5908, 4163, 3597],
    [38298, 30391, 35695, 32178, 32934],
    [14921, 13820, 17193, 13380, 13953],
    [418, 236, 283, 470, 618],
    [4407, 4285, 4817, 3953, 4044],
    [1280, 966, 1029, 673, 807],
]

# Respondents per year and sector: NULL, formal, informal, domestic, unclassified.
SECTOR_BY_YEAR = {
    2015: [5687, 61346, 55047, 2522, 8342],
    2016: [5251, 49261, 48546, 2249, 5853],
    2017: [5846, 63713, 62307, 3002, 5785],
    2018: [4626, 53674, 52309, 2660, 4931],
    2019: [4851, 53775, 52980, 2806, 5407],
}

# One province's respondents per year and sector, same column order.
LOJA_SECTOR_BY_YEAR = {
    2015: [207, 1652, 2132, 75, 154],
    2016: [143, 1231, 1761, 58, 141],
    2017: [153, 1580, 2099, 65, 128],
    2018: [117, 1092, 2274, 59, 130],
    2019: [143, 1051, 2382, 51, 126],
}


def _expand(spark, cells, column):
    """One row per counted person: (anio, provincia, <column>) from (year, value, count)."""
    counts = spark.createDataFrame(cells, f"anio int, provincia string, {column} string, c int")
    return counts.select(
        "anio", "provincia", column, F.explode(F.sequence(F.lit(1), F.col("c"))).alias("_i")
    ).drop("_i")


def test_status_by_year_and_unemployment_rate(spark):
    cells = [
        (y, "Guayas", label, STATUS_BY_YEAR[i][j])
        for i, label in enumerate(S.STATUS_LABELS)
        for j, y in enumerate(YEARS)
    ]
    survey = _expand(spark, cells, "condicion_actividad")
    wide = A.status_by_year(survey).collect()
    assert [r["anio"] for r in wide] == YEARS
    for j, row in enumerate(wide):
        assert [row[c] for c in S.STATUS_COLUMNS] == [STATUS_BY_YEAR[i][j] for i in range(8)]
    assert sum(sum(v) for v in STATUS_BY_YEAR) == 622776
    rates = [round(r["pct"], 2) for r in A.unemployment_rate_by_year(survey).collect()]
    assert rates == [4.28, 4.72, 4.16, 3.91, 4.05]


def _sector_cells(table, province):
    labels = [None, *S.SECTOR_LABELS]
    return [(y, province, labels[k], n) for y, row in table.items() for k, n in enumerate(row)]


def test_sector_tables_and_shares(spark):
    survey = _expand(spark, _sector_cells(SECTOR_BY_YEAR, "Guayas"), "sectorizacion")
    wide = {r["anio"]: r for r in A.sector_by_year(survey).collect()}
    for y, row in SECTOR_BY_YEAR.items():
        assert [wide[y][c] for c in [S.SECTOR_NULL_COLUMN, *S.SECTOR_COLUMNS]] == row
    shares = {(r["anio"], r["sectorizacion"]): r["pct"] for r in A.sector_share_by_year(survey).collect()}
    assert round(shares[(2019, S.FORMAL)], 1) == 46.8
    assert round(shares[(2019, S.INFORMAL)], 1) == 46.1


def test_province_sector_shares_leave_null_out(spark):
    survey = _expand(spark, _sector_cells(LOJA_SECTOR_BY_YEAR, "Loja"), "sectorizacion")
    wide = {r["anio"]: r for r in A.province_sector_by_year(survey, "Loja").collect()}
    assert wide[2019]["sector_null"] == 143
    shares = {
        (r["anio"], r["sectorizacion"]): r["pct"]
        for r in A.province_sector_share_by_year(survey, "Loja").collect()
    }
    assert round(shares[(2019, S.INFORMAL)]) == 66
    assert round(shares[(2019, S.FORMAL)]) == 29
    total = sum(sum(v) for v in LOJA_SECTOR_BY_YEAR.values())
    assert total == 19004
    assert A.province_respondents(survey, "Loja").collect()[0]["n"] == total


# Total labour income per province, as published (largest first).
INCOME_BY_PROVINCE = [
    ("Pichincha", 34235056), ("Guayas", 31664839), ("Tungurahua", 23517342), ("Azuay", 21332500),
    ("El Oro", 16794428), ("Manabi", 11287022), ("Imbabura", 10098023), ("Cotopaxi", 9528130),
    ("Los Rios", 8751887), ("Esmeraldas", 7735284), ("Loja", 6232299),
    ("Santo Domingo de los Tsachilas", 5880012), ("Chimborazo", 5778422), ("Pastaza", 5221846),
    ("Orellana", 5120025), ("Napo", 5091745), ("Santa Elena", 5082248), ("Sucumbios", 5052343),
    ("Carchi", 4889173), ("Galapagos", 4732774), ("Cañar", 4651791), ("Morona Santiago", 4596818),
    ("Zamora Chinchipe", 4572014), ("Bolivar", 4018774),
]

# Literacy-centre respondents per year (2015-2019) and province; None where the table is empty.
LITERACY_YEAR_PROVINCE = {
    "Azuay": [29, 13, 36, 52, 33], "Bolivar": [50, 36, 72, 19, 13], "Carchi": [22, 7, 14, 5, None],
    "Cañar": [27, 15, 23, 18, 20], "Chimborazo": [127, 66, 86, 146, 162], "Cotopaxi": [158, 88, 81, 65, 62],
    "El Oro": [13, 15, 19, 13, 12], "Esmeraldas": [14, 10, 13, 6, 6], "Galapagos": [1, 2, 1, None, None],
    "Guayas": [23, 30, 35, 46, 30], "Imbabura": [61, 44, 73, 19, 27], "Loja": [35, 15, 26, 37, 26],
    "Los Rios": [28, 22, 35, 25, 13], "Manabi": [34, 12, 12, 43, 31], "Morona Santiago": [5, 18, 16, 5, 3],
    "Napo": [19, 25, 20, None, 6], "Orellana": [19, 21, 26, 6, 4], "Pastaza": [32, 18, 19, 5, 5],
    "Pichincha": [30, 23, 14, 24, 27], "Santa Elena": [13, 5, 15, 4, 1],
    "Santo Domingo de los Tsachilas": [19, 7, 8, 5, 5], "Sucumbios": [22, 12, 5, None, None],
    "Tungurahua": [93, 35, 49, 72, 54], "Zamora Chinchipe": [31, 18, 29, 6, 10],
}

# One province's unemployed and "employed as published" respondents per year and gender.
LOJA_UNEMPLOYED_BY_GENDER = {2015: (95, 112), 2016: (67, 76), 2017: (68, 85), 2018: (55, 62), 2019: (66, 77)}
LOJA_EMPLOYED_AS_PUBLISHED = {
    2015: (2396, 1824), 2016: (1839, 1495), 2017: (2235, 1790), 2018: (2033, 1639), 2019: (2008, 1745),
}


def test_income_ranking(spark):
    survey = spark.createDataFrame(INCOME_BY_PROVINCE, "provincia string, ingreso_laboral int")
    got = [(r["provincia"], r["total_income"]) for r in A.income_by_province(survey).collect()]
    assert got == INCOME_BY_PROVINCE


def test_literacy_tables(spark):
    cells = [
        (y, p, S.LITERACY_CENTRE, n)
        for p, counts in LITERACY_YEAR_PROVINCE.items()
        for y, n in zip(YEARS, counts)
        if n is not None
    ]
    survey = _expand(spark, cells, "nivel_de_instruccion")
    wide = A.literacy_year_province(survey)
    assert wide.columns[1:5] == ["azuay", "bolivar", "carchi", "canar"]
    rows = {r["anio"]: r for r in wide.collect()}
    for p, counts in LITERACY_YEAR_PROVINCE.items():
        column = S.column_name_for(p)
        assert [rows[y][column] for y in YEARS] == counts
    ranking = A.literacy_by_province(survey).collect()
    assert ranking[0]["provincia"] == "Chimborazo" and ranking[0]["n"] == 587
    assert sum(r["n"] for r in ranking) == 3360 and ranking[-1]["provincia"] == "Galapagos"


def test_literacy_area_share(spark):
    counts = spark.createDataFrame(
        [("Chimborazo", S.LITERACY_CENTRE, S.RURAL, 566), ("Chimborazo", S.LITERACY_CENTRE, S.URBAN, 21)],
        "provincia string, nivel_de_instruccion string, area string, c int",
    )
    survey = counts.select(
        "provincia", "nivel_de_instruccion", "area", F.explode(F.sequence(F.lit(1), F.col("c"))).alias("_i")
    )
    got = [(r["area"], r["n"]) for r in A.literacy_area_share(survey).collect()]
    assert got == [(S.RURAL, 566), (S.URBAN, 21)]


def test_province_gender_tables(spark):
    def cells(table, status):
        return [
            (y, "Loja", g, status, n)
            for y, pair in table.items()
            for g, n in zip(S.GENDER_LABELS, pair)
        ]

    counts = spark.createDataFrame(
        cells(LOJA_UNEMPLOYED_BY_GENDER, S.OPEN_UNEMPLOYMENT)
        + cells({y: (a - u, b - v) for (y, (a, b)), (u, v) in
                 zip(LOJA_EMPLOYED_AS_PUBLISHED.items(), LOJA_UNEMPLOYED_BY_GENDER.values())}, S.ADEQUATE),
        "anio int, provincia string, genero string, condicion_actividad string, c int",
    )
    survey = counts.select(
        "anio", "provincia", "genero", "condicion_actividad",
        F.explode(F.sequence(F.lit(1), F.col("c"))).alias("_i"),
    )
    unemployed = {r["anio"]: (r["genero_1_hombre"], r["genero_2_mujer"])
                  for r in A.province_unemployed_by_gender(survey).collect()}
    published = {r["anio"]: (r["genero_1_hombre"], r["genero_2_mujer"])
                 for r in A.province_employed_by_gender(survey, as_published=True).collect()}
    assert unemployed == LOJA_UNEMPLOYED_BY_GENDER
    assert published == LOJA_EMPLOYED_AS_PUBLISHED
    assert sum(map(sum, published.values())) == 19004
