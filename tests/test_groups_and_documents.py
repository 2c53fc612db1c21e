"""Route and vehicle groups, and the KPI document read back."""

import json
import re
import statistics

from fleetlake import config
from fleetlake.plans import ml
from fleetlake.sources.published import area_of

ROUTES = ("_id string, grupo int, silueta double, codigo_ruta string, zona string, numero_paradas int, distancia_total_km double, "
          "velocidad_efectiva_kmh double, retraso_medio_min double, incidentes_por_viaje double, retraso_salida_medio_min double")


def test_catalogue_holds_every_clustered_route_once(spark, mid_dir):
    groups = ml.route_group_catalogue(spark, mid_dir).collect()
    clustered = area_of(spark, "route_clustering", mid_dir).read("clusters_rutas").count()
    codes = [code for group in groups for code in group["rutas"]]
    assert len(codes) == len(set(codes)) == clustered == sum(g["n_rutas"] for g in groups)
