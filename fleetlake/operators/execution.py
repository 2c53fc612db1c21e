"""How trips were carried out: which vehicle served which route, how far a trip kept to its plan, how delays carry on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import micros, minutes_between
from fleetlake.operators import cleaning


def route_periods(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Runs of consecutive trips of a vehicle on one route.

    Most trips have the route of the trip before. Those of a vehicle on one day
    are reduced to their runs first, so the window over a whole vehicle sees a
    few rows a day however many trips it has.
    """
    order = ["fecha", "hora_salida_programada", "_id"]
    ran = trips.where((F.col("estatus").isNull() | (F.col("estatus") != "CANCELADO")) & F.col("vehiculo_id").isNotNull()).select(
        "vehiculo_id", "ruta_id", *order, F.to_date("fecha").alias("dia"))

    def runs(rows: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
        """Number the runs of equal routes within ``keys``."""
        window = Window.partitionBy(*keys).orderBy(*by)
        starts = (F.row_number().over(window) == 1) | ~F.col("ruta_id").eqNullSafe(F.lag("ruta_id").over(window))
        return rows.withColumn("_new", starts.cast("int")).withColumn("periodo", F.sum("_new").over(window).cast("int"))

    daily = runs(ran, ["vehiculo_id", "dia"], order).groupBy("vehiculo_id", "dia", "periodo", "ruta_id").agg(
        F.count(F.lit(1)).alias("n")).withColumnRenamed("periodo", "en_dia")
    periods = runs(daily, ["vehiculo_id"], ["dia", "en_dia"]).groupBy("vehiculo_id", "periodo", "ruta_id").agg(
        F.min("dia").alias("desde"), F.max("dia").alias("hasta"), F.sum("n").alias("viajes"), F.countDistinct("dia").alias("dias"))
    assigned = routes.select(F.col("_id").alias("ruta_id"), F.col("vehiculo_asignado_id").alias("_assigned"))
    last = F.max("periodo").over(Window.partitionBy("vehiculo_id"))
    return periods.withColumn("vigente", F.col("periodo") == last).join(assigned, "ruta_id", "left").select(
        "vehiculo_id", "periodo", "ruta_id", "desde", "hasta", "viajes", "dias",
        F.coalesce(F.col("_assigned") == F.col("vehiculo_id"), F.lit(False)).alias("es_titular"), "vigente")


def plan_adherence(trips: DataFrame, routes: DataFrame, ok: DataFrame) -> DataFrame:
    """Per trip: planned stops, visits, what was left out, added or visited out of order, and the last stop reached.

    A trip has a few dozen visits, so they are gathered per trip and compared with the route's stops in place.
    """
    visit = F.struct(F.col("orden_parada").alias("orden"), "cliente_id", F.col("hora_real_llegada").alias("llegada"),
                     "_id", "retraso_min")
    visits = ok.where(F.col("viaje_id").isNotNull()).groupBy("viaje_id").agg(F.collect_list(visit).alias("v"))
    plans = routes.select(F.col("_id").alias("ruta_id"), F.coalesce("paradas", F.array()).alias("p"))
    df = (trips.select("_id", "ruta_id").join(plans, "ruta_id", "left")
          .join(visits.withColumnRenamed("viaje_id", "_id"), "_id", "left")
          .withColumn("p", F.coalesce("p", F.array())).withColumn("v", F.coalesce("v", F.array())))

    def matches(stop, visited):
        return F.coalesce((stop["orden"] == visited["orden"]) & (stop["cliente_id"] == visited["cliente_id"]), F.lit(False))

    def number(kept):
        return F.size(kept).cast("long")

    late = F.filter("v", lambda x: F.exists("v", lambda y: F.coalesce(
        (y["orden"] < x["orden"]) & (x["llegada"] < y["llegada"]), F.lit(False))))
    # The latest arrival; ties go to the largest stop number, then to the smallest id.
    last = F.try_element_at(F.array_sort("v", lambda x, y: F.when(x["llegada"] > y["llegada"], -1).when(
        x["llegada"] < y["llegada"], 1).when(F.coalesce(x["orden"], F.lit(-1)) > F.coalesce(y["orden"], F.lit(-1)), -1).when(
        F.coalesce(x["orden"], F.lit(-1)) < F.coalesce(y["orden"], F.lit(-1)), 1).when(x["_id"] < y["_id"], -1).when(
        x["_id"] > y["_id"], 1).otherwise(0)), F.lit(1))
    df = df.select(
        "_id", F.size("p").alias("paradas_plan"), number(F.col("v")).alias("visitas"),
        number(F.filter("p", lambda stop: ~F.exists("v", lambda visited: matches(stop, visited)))).alias("omitidas"),
        number(F.filter("v", lambda visited: ~F.exists("p", lambda stop: matches(stop, visited)))).alias("fuera_de_plan"),
        number(late).alias("fuera_de_orden"), last.alias("_last"))
    kept = (F.col("visitas") > 0) & (F.col("omitidas") + F.col("fuera_de_plan") + F.col("fuera_de_orden") == 0)
    return df.select("_id", "paradas_plan", "visitas", "omitidas", "fuera_de_plan", "fuera_de_orden",
                     F.col("_last.orden").alias("ultima_parada"), F.col("_last.retraso_min").alias("retraso_ultima_min"),
                     kept.alias("cumplido"))


def propagated_etas(labelled: DataFrame) -> DataFrame:
    """Every stop's estimate moved by the delay of the last stop reached before it on the trip.

    One window per trip carries the last measured stop forward; stops of equal
    number do not see each other.
    """
    measured = F.col("calidad_dato") == cleaning.OK
    base = F.struct(F.col("orden_parada").alias("n"), F.col("hora_real_llegada").alias("at"), "_id", "retraso_min")
    # Of equal stop numbers the latest arrival counts, then the smallest id.
    stops = labelled.where(F.col("viaje_id").isNotNull() & F.col("orden_parada").isNotNull() & measured).groupBy(
        "viaje_id", "orden_parada").agg(F.sort_array(F.collect_list(base)).alias("all"))
    latest = F.array_max(F.transform("all", lambda x: x["at"]))
    stops = stops.select("viaje_id", "orden_parada", F.filter("all", lambda x: x["at"].eqNullSafe(latest))[0].alias("_base"))
    numbers = labelled.select("viaje_id", "orden_parada").distinct().join(stops, ["viaje_id", "orden_parada"], "left")
    before = Window.partitionBy("viaje_id").orderBy("orden_parada").rowsBetween(Window.unboundedPreceding, -1)
    carried = numbers.select("viaje_id", "orden_parada", F.last("_base", ignorenulls=True).over(before).alias("_base"))
    delay = F.coalesce("_base.retraso_min", F.lit(0.0))
    df = labelled.where(F.col("calidad_dato") != cleaning.LEGIT_NULL).join(carried, ["viaje_id", "orden_parada"], "left")
    # Delays have one decimal, so a tenth of a minute is the unit that adds up exactly.
    moved = F.timestamp_micros(micros("hora_estimada_llegada") + F.round(delay * 10).cast("long") * 6_000_000)
    return df.withColumn("eta_propagada", moved).select(
        "_id", "viaje_id", "orden_parada", F.col("_base._id").alias("entrega_base_id"), delay.alias("retraso_arrastrado_min"),
        "eta_propagada", minutes_between("hora_estimada_llegada", "hora_real_llegada").alias("error_plan_min"),
        minutes_between("eta_propagada", "hora_real_llegada").alias("error_propagado_min"))
