"""Report operators on rows made up here, with the expected rows written by hand."""

import datetime as dt

import pytest

from fleetlake.operators import analytics, reports

UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def test_planned_times_read_clock_texts(spark):
    texts = {"a": "7:5", "b": "25:10", "c": "noon", "d": " 08 : 30 :59", "e": None, "f": "12", "g": "6:60", "h": "-1:10"}
    routes = spark.createDataFrame(list(texts.items()), "_id string, hora_salida_programada string")
    day, start = ts(2026, 1, 5, 3, 4, 5), ts(2026, 1, 5, 8)
    trips = spark.createDataFrame([(f"t{r}", r, day, start) for r in [*texts, "unknown"]],
                                  "_id string, ruta_id string, fecha timestamp, hora_salida_programada timestamp")
    rows = [(r, f"t{r}", 10.5, 2, ts(2026, 1, 5, 8, 20)) for r in [*texts, "unknown"]] + [("lost", "none", 1.0, 1, day)]
    deliveries = spark.createDataFrame(rows, "_id string, viaje_id string, tiempo_estimado_min double, orden_parada int, "
                                             "hora_estimada_llegada timestamp")
    got = {r["_id"]: r for r in reports.planned_times(deliveries, trips, routes).collect()}
    plan = {key: row["hora_salida_plan"] and row["hora_salida_plan"].astimezone(UTC) for key, row in got.items()}
    assert plan == {**{key: day for key in rows_without_clock(texts)}, "a": ts(2026, 1, 5, 7, 5), "d": ts(2026, 1, 5, 8, 30),
                    "lost": None}
    assert got["a"]["eta_por_defecto"].astimezone(UTC) == ts(2026, 1, 5, 8, 21)
    assert got["a"]["desfase_min"] == -1.0
    assert got["lost"]["eta_por_defecto"] is None and got["lost"]["desfase_min"] is None


def rows_without_clock(texts):
    return [key for key in [*texts, "unknown"] if key not in ("a", "d")]


def test_incident_search_filters_and_pages(spark):
    rows = [("1", "TRAFICO", "ALTA", "v", ts(2026, 1, 5), None), ("2", " trafico", "BAJA", "v", ts(2026, 1, 5, 23, 59, 59), ts(2026, 1, 6)),
            ("3", "CLIMA", "ALTA", "w", ts(2026, 1, 6), None), ("4", None, None, None, None, None)]
    incidents = spark.createDataFrame(rows, "_id string, tipo string, severidad string, viaje_id string, "
                                            "fecha_hora_inicio timestamp, fecha_hora_fin timestamp")

    def ids(**wanted):
        return sorted(r["_id"] for r in reports.search_incidents(incidents, **wanted).collect())

    assert ids() == ["1", "2", "3", "4"]
    assert ids(tipo="Trafico ") == ["1", "2"]
    assert ids(fecha_desde="2026-01-05", fecha_hasta="2026-01-05") == ["1", "2"]
    assert ids(solo_abiertos=True, severidad="ALTA") == ["1", "3"]
    with pytest.raises(ValueError):
        ids(tipo="HUELGA")
    second = reports.page(incidents, [incidents["_id"].desc()], skip=1, limit=2).orderBy("posicion").collect()
    assert [(r["posicion"], r["_id"], r["total"]) for r in second] == [(2, "3", 4), (3, "2", 4)]


def test_catalogue_search_matches_literal_text(spark):
    schema = ("catalogo string, _id string, codigo string, nombre string, otro string, estado string, tipo string, "
              "zona string, municipios array<string>, activo boolean")
    rows = [("CLIENTES", "1", "CLI-1", "Abarrotes 100% Sol", None, None, "MINORISTA", None, ["León", None], True),
            ("VEHICULOS", "2", "VEH-1", "Marca Uno", "abc-12", "DISPONIBLE", "LIGERO", None, None, None),
            ("RUTAS", "3", "RUT-1", "Norte", None, None, None, "NORTE", None, False)]
    entries = spark.createDataFrame(rows, schema)

    def ids(**wanted):
        return sorted(r["_id"] for r in reports.search_catalogues(entries, **wanted).collect())

    assert ids(texto=" ") == ["1", "2"]
    assert ids(texto="0% s") == ["1"]
    assert ids(texto="ABC-1") == ["2"]
    assert ids(municipio="león ") == ["1"] and ids(municipio="leon") == []
    assert ids(zona="norte") == [] and ids(zona="norte", inactivos=True) == ["3"]


def test_history_ignores_the_same_day_and_later_ones(spark):
    def row(i, day, late_minutes):
        due = ts(2026, 1, day, 9)
        return (str(i), f"E{i}", f"t{i}", "c", 1, "r", ts(2026, 1, day), due,
                None if late_minutes is None else due + dt.timedelta(minutes=late_minutes), "ENTREGADA", None)

    raw = spark.createDataFrame(
        [row(1, 5, 10), row(2, 5, 20), row(3, 6, 60), row(4, 8, None)],
        "_id string, folio_entrega string, viaje_id string, cliente_id string, orden_parada int, ruta_id string, "
        "fecha timestamp, hora_estimada_llegada timestamp, hora_real_llegada timestamp, estatus string, causa_retraso string")
    got = {r[0]: tuple(r)[2:] for r in reports.route_delay_history(raw).collect()}
    assert got["1"] == got["2"] == (0, None, None)
    assert got["3"] == (2, 15.0, 50.0)
    assert got["4"] == (3, 30.0, pytest.approx(200 / 3))


def test_keywords_count_texts_and_occurrences(spark):
    # Notes made up for the test; the second spells its accent as a letter of its own.
    notes = [("Cami\u00f3n, cami\u00f3n!", "OK", 20.0), ("CAMIO\u0301N2tarde", "OK", 1.0), ("tarde", "SIN_HORA_REAL", None), (None, "OK", 9.0),
             ("12 \u0301-", "OK", 99.0)]
    deliveries = spark.createDataFrame(notes, "observaciones string, calidad_dato string, retraso_min double")
    incidents = spark.createDataFrame([("lluvia", " clima "), ("Lluvia lluvia", "OTRO"), ("lluvia", None), (None, "OTRO")],
                                      "descripcion string, tipo string")
    got = {(r["fuente"], r["palabra"]): tuple(r)[2:] for r in analytics.keyword_counts(deliveries, incidents).collect()}
    assert got == {("ENTREGA", "cami\u00f3n"): (2, 3, 50.0, 50.0, None), ("ENTREGA", "tarde"): (2, 2, 50.0, 0.0, None),
                   ("INCIDENTE", "lluvia"): (3, 4, 100.0, None, "CLIMA")}
