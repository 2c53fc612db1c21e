"""Declared schemas of the ten operational tables.

Jobs read every table with these schemas instead of inferring types, so a
file whose columns or types drift fails loudly instead of being coerced.
All timestamps are UTC instants; ids are 24-character hex strings.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, D, I, L, B, T = StringType(), DoubleType(), IntegerType(), LongType(), BooleanType(), TimestampType()


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Provenance and soft-delete columns carried by every table but trip_events.
_COMMON = (("origen_dato", S), ("activo", B), ("fecha_creacion", T), ("fecha_modificacion", T))

ADDRESS = _struct(("alias", S), ("calle", S), ("numero", S), ("colonia", S), ("municipio", S),
                  ("estado", S), ("cp", S), ("referencias", S), ("principal", B))
STOP = _struct(("orden", I), ("cliente_id", S), ("direccion_alias", S),
               ("distancia_desde_anterior_km", D), ("tiempo_estimado_min", D))
STATUS_STEP = _struct(("estatus", S), ("fecha_hora", T), ("usuario", S), ("motivo", S))

CONSIGNEES = _struct(
    ("_id", S), ("codigo_cliente", S), ("nombre", S), ("razon_social", S), ("tipo_cliente", S),
    ("telefono", S), ("email", S), ("direcciones", ArrayType(ADDRESS)),
    ("ventana_horaria", _struct(("inicio", S), ("fin", S))), *_COMMON)

VEHICLES = _struct(
    ("_id", S), ("codigo_vehiculo", S), ("placa", S), ("marca", S), ("modelo", S),
    ("tipo_vehiculo", S), ("estado_operativo", S), ("anio", I), ("capacidad_carga_kg", D),
    ("capacidad_tanque_litros", D), ("rendimiento_nominal_km_l", D), ("odometro_actual_km", D),
    ("ruta_asignada_id", S), ("tipo_combustible", S), *_COMMON)

DRIVERS = _struct(
    ("_id", S), ("codigo_operador", S), ("nombre_completo", S), ("estado", S),
    ("licencia", _struct(("numero", S), ("tipo", S), ("vigencia", T))),
    ("fecha_ingreso", T), ("vehiculo_asignado_id", S), *_COMMON)

ROUTES = _struct(
    ("_id", S), ("codigo_ruta", S), ("nombre", S), ("hora_salida_programada", S), ("zona", S),
    ("vehiculo_asignado_id", S),
    ("origen", _struct(("nombre", S), ("calle", S), ("numero", S), ("colonia", S),
                       ("municipio", S), ("estado", S), ("cp", S))),
    ("paradas", ArrayType(STOP)), ("dias_operacion", ArrayType(S)), *_COMMON)

TRIPS = _struct(
    ("_id", S), ("folio_viaje", S), ("ruta_id", S), ("vehiculo_id", S), ("operador_id", S),
    ("estatus", S), ("fecha", T), ("hora_salida_programada", T), ("hora_salida_real", T),
    ("hora_regreso_real", T), ("odometro_inicial_km", D), ("odometro_final_km", D),
    ("total_entregas_programadas", I), *_COMMON)

DELIVERIES = _struct(
    ("_id", S), ("folio_entrega", S), ("viaje_id", S), ("ruta_id", S), ("cliente_id", S),
    ("nombre_cliente", S), ("vehiculo_id", S), ("placa", S), ("operador_id", S),
    ("nombre_operador", S), ("estatus", S), ("orden_parada", I), ("fecha", T),
    ("hora_estimada_llegada", T), ("hora_real_llegada", T), ("tiempo_estimado_min", D),
    ("distancia_km", D), ("historial_estatus", ArrayType(STATUS_STEP)),
    ("incidentes_ids", ArrayType(S)), ("causa_retraso", S), ("observaciones", S), *_COMMON)

INCIDENTS = _struct(
    ("_id", S), ("folio_incidente", S), ("tipo", S), ("severidad", S), ("fuente", S),
    ("fecha_hora_inicio", T), ("fecha_hora_fin", T), ("tiempo_perdido_estimado_min", D),
    ("viaje_id", S), ("ruta_id", S), ("descripcion", S),
    ("ubicacion", _struct(("zona", S), ("referencia", S))), *_COMMON)

FUEL_LOADS = _struct(
    ("_id", S), ("folio_carga", S), ("vehiculo_id", S), ("viaje_id", S), ("tipo_combustible", S),
    ("estacion", S), ("fecha", T), ("litros", D), ("precio_por_litro", D), ("odometro_km", D),
    *_COMMON)

MAINTENANCE_ORDERS = _struct(
    ("_id", S), ("folio_mantenimiento", S), ("vehiculo_id", S), ("tipo", S), ("estatus", S),
    ("fecha_programada", T), ("fecha_realizada", T), ("odometro_km", D), ("costo", D),
    ("descripcion", S), *_COMMON)

TRIP_EVENTS = _struct(
    ("_id", S), ("viaje_id", S), ("tipo_evento", S), ("entrega_id", S), ("motivo", S),
    ("fecha_hora", T), ("ubicacion", _struct(("lat", D), ("lon", D))), ("origen_dato", S),
    ("fecha_creacion", T))

SCHEMAS: dict[str, StructType] = {
    "consignees": CONSIGNEES,
    "vehicles": VEHICLES,
    "drivers": DRIVERS,
    "routes": ROUTES,
    "trips": TRIPS,
    "deliveries": DELIVERIES,
    "incidents": INCIDENTS,
    "fuel_loads": FUEL_LOADS,
    "maintenance_orders": MAINTENANCE_ORDERS,
    "trip_events": TRIP_EVENTS,
}

TABLE_NAMES = tuple(SCHEMAS)

# The delivery fact of the warehouse: keys, model features, targets and measures.
DELIVERY_FACT = _struct(
    ("_id", S), ("folio_entrega", S), ("fecha_id", I), ("viaje_id", S), ("ruta_id", S), ("cliente_id", S),
    ("vehiculo_id", S), ("operador_id", S), ("fecha", T), ("anio", I), ("mes", I), ("orden_parada", I),
    ("tiempo_estimado_min", D), ("distancia_km", D), ("dia_semana", I), ("es_fin_semana", I), ("franja_horaria", S),
    ("n_incidentes_acumulados", I), ("retraso_salida_min", D), ("incidentes_viaje", L), ("zona", S),
    ("numero_paradas_ruta", I), ("distancia_total_ruta_km", D), ("velocidad_efectiva_kmh", D), ("tipo_vehiculo", S),
    ("antiguedad_vehiculo_anios", I), ("rendimiento_nominal_km_l", D), ("experiencia_operador_meses", D),
    ("tipo_cliente", S), ("tiempo_real_min", D), ("retraso_min", D), ("es_retraso", I), ("estatus", S),
    ("causa_retraso", S), ("calidad_dato", S), ("es_outlier_iqr", I), ("folio_viaje", S), ("numero_entregas", I),
    ("entrega_completada", I), ("minutos_perdidos_incidentes", D), ("costo_combustible_asignado", D),
    ("porcentaje_desviacion", D), ("rendimiento_km_l", D), ("dias_desde_mantenimiento", I), ("origen_dato", S),
    ("fecha_carga", T))

# Columns that every row of a table must fill.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "consignees": ("_id", "codigo_cliente", "nombre", "direcciones", "origen_dato", "fecha_creacion"),
    "vehicles": ("_id", "codigo_vehiculo", "placa", "marca", "modelo", "tipo_vehiculo", "estado_operativo", "anio",
                 "origen_dato", "fecha_creacion"),
    "drivers": ("_id", "codigo_operador", "nombre_completo", "estado", "origen_dato", "fecha_creacion"),
    "routes": ("_id", "codigo_ruta", "nombre", "hora_salida_programada", "origen", "paradas", "origen_dato",
               "fecha_creacion"),
    "trips": ("_id", "folio_viaje", "ruta_id", "vehiculo_id", "operador_id", "estatus", "fecha",
              "hora_salida_programada", "total_entregas_programadas", "origen_dato", "fecha_creacion"),
    "deliveries": ("_id", "folio_entrega", "viaje_id", "ruta_id", "cliente_id", "nombre_cliente", "vehiculo_id",
                   "placa", "operador_id", "nombre_operador", "estatus", "orden_parada", "fecha",
                   "hora_estimada_llegada", "tiempo_estimado_min", "distancia_km", "origen_dato", "fecha_creacion"),
    "incidents": ("_id", "folio_incidente", "tipo", "severidad", "fuente", "fecha_hora_inicio", "origen_dato",
                  "fecha_creacion"),
    "fuel_loads": ("_id", "folio_carga", "vehiculo_id", "fecha", "litros", "precio_por_litro", "odometro_km",
                   "origen_dato", "fecha_creacion"),
    "maintenance_orders": ("_id", "folio_mantenimiento", "vehiculo_id", "tipo", "estatus", "fecha_programada",
                           "origen_dato", "fecha_creacion"),
    "trip_events": ("_id", "viaje_id", "tipo_evento", "fecha_hora", "origen_dato", "fecha_creacion"),
}
