"""Business catalogues, thresholds and goals shared by every job.

Values are the operational rules of the delivery business: a delivery is
late when it arrives more than 15 minutes after its estimate, catalogue
columns only accept the listed codes, and the executive KPIs are judged
against fixed goals.
"""

from __future__ import annotations

import datetime as _dt

# Minutes after the estimate beyond which a delivery counts as late.
LATE_THRESHOLD_MIN = 15

# Default point in time for alert jobs: end of the 26-week activity period.
DEFAULT_AS_OF = _dt.datetime(2026, 3, 2, 0, 0, tzinfo=_dt.timezone.utc)

# Days between preventive services, and warning windows of the alert jobs.
MAINTENANCE_PERIOD_DAYS = 30
MAINTENANCE_WARNING_DAYS = 7
LICENCE_WARNING_DAYS = 30

# Reference year for vehicle age in the vehicle dimension.
VEHICLE_AGE_REFERENCE_YEAR = 2026

# Business key of a planned delivery: one stop of one trip.
DELIVERY_BUSINESS_KEY = ("viaje_id", "cliente_id", "orden_parada")

# Status catalogues.
DELIVERY_STATUSES = ("PROGRAMADA", "EN_RUTA", "ENTREGADA", "NO_ENTREGADA", "CANCELADA")
TRIP_STATUSES = ("PROGRAMADO", "EN_CURSO", "FINALIZADO", "CANCELADO")
OPEN_TRIP_STATUSES = ("PROGRAMADO", "EN_CURSO")
INCIDENT_TYPES = ("TRAFICO", "ACCIDENTE", "PROTESTA", "CLIMA", "FALLA_VEHICULO", "CLIENTE_AUSENTE", "OTRO")
INCIDENT_SEVERITIES = ("BAJA", "MEDIA", "ALTA")
INCIDENT_SOURCES = ("MANUAL", "API_EXTERNA", "SIMULADO")
PROVENANCES = ("REAL", "SIMULADO")
TRIP_EVENT_TYPES = ("SALIDA", "LLEGADA_PARADA", "INCIDENTE", "DESVIO", "RECALCULO_ETA", "REGRESO")
MAINTENANCE_TYPES = ("PREVENTIVO", "CORRECTIVO")
MAINTENANCE_STATUSES = ("PROGRAMADO", "REALIZADO", "VENCIDO")
OPEN_MAINTENANCE_STATUSES = ("PROGRAMADO", "VENCIDO")
VEHICLE_TYPES = ("LIGERO", "MEDIANO", "PESADO")
VEHICLE_STATES = ("DISPONIBLE", "EN_RUTA", "EN_MANTENIMIENTO", "BAJA")
FUEL_TYPES = ("DIESEL", "GASOLINA")
DRIVER_STATES = ("ACTIVO", "INACTIVO")
ZONES = ("NORTE", "SUR", "ORIENTE", "PONIENTE")
CONSIGNEE_TYPES = ("MINORISTA", "MAYORISTA", "INDUSTRIAL", "INSTITUCIONAL")

# Cause catalogue of a delivery: the incident types plus "no cause".
NO_CAUSE = "NINGUNA"
DELAY_CAUSES = INCIDENT_TYPES + (NO_CAUSE,)
UNRECORDED_CAUSE = "NO REGISTRADA"

# Allowed steps of a delivery's status history; the first entry must be PROGRAMADA.
DELIVERY_TRANSITIONS = {
    "PROGRAMADA": ("EN_RUTA", "CANCELADA"),
    "EN_RUTA": ("ENTREGADA", "NO_ENTREGADA", "CANCELADA"),
    "ENTREGADA": (),
    "NO_ENTREGADA": (),
    "CANCELADA": (),
}
DELIVERY_FIRST_STATUS = "PROGRAMADA"

# Day parts of the estimated arrival hour, half-open [start, end) bands in order.
DAY_PARTS = (
    ("MADRUGADA", 0, 7),
    ("PICO_MATUTINO", 7, 10),
    ("VALLE", 10, 17),
    ("PICO_VESPERTINO", 17, 20),
    ("NOCHE", 20, 24),
)
DAY_PART_NAMES = tuple(name for name, _, _ in DAY_PARTS)

# Spanish calendar names, upper case without accents (January first, Monday first).
MONTH_NAMES = ("ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO", "JULIO",
               "AGOSTO", "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE")
DAY_NAMES = ("LUNES", "MARTES", "MIERCOLES", "JUEVES", "VIERNES", "SABADO", "DOMINGO")

# The executive KPIs in their order: name, unit, title and reading of the value.
EXECUTIVE_KPIS = (
    ("entregas_totales", "entregas", "Entregas totales", "Se registraron %,.0f entregas en el periodo."),
    ("puntualidad", "%", "Puntualidad", "El %.1f %% de las entregas medibles llegó a tiempo."),
    ("retraso_medio", "min", "Retraso medio", "Una entrega llega en promedio %.1f minutos después de lo estimado."),
    ("retraso_mediano", "min", "Retraso mediano", "La mitad de las entregas llega con %.1f minutos de retraso o menos."),
    ("km_totales", "km", "Kilómetros recorridos", "La flotilla recorrió %,.1f km en viajes finalizados."),
    ("costo_combustible", "MXN", "Costo de combustible", "El combustible costó %,.2f MXN."),
    ("costo_por_km", "MXN/km", "Costo por kilómetro", "Cada kilómetro costó %.2f MXN de combustible."),
    ("rendimiento_flotilla", "km/l", "Rendimiento de la flotilla", "Los vehículos rinden en promedio %.2f km por litro."),
    ("vehiculos_mantenimiento", "vehículos", "Vehículos en mantenimiento", "Hay %.0f vehículos en mantenimiento."),
    ("incidentes", "incidentes", "Incidentes", "Se reportaron %,.0f incidentes."),
)
TRAFFIC_LIGHTS = ("VERDE", "AMARILLO", "ROJO", "NEUTRO")

# Executive KPI goals: (goal, higher_is_better); 10 % margin gives the amber band. The goal of
# rendimiento_flotilla is the mean nominal efficiency of the vehicles.
KPI_GOALS = {
    "puntualidad": (85.0, True),
    "retraso_medio": (10.0, False),
    "retraso_mediano": (10.0, False),
    "vehiculos_mantenimiento": (4.0, False),
}
KPI_MARGIN = 0.10

# Delay bands of the distribution report, right-closed, lower bound exclusive.
DELAY_BANDS = (
    ("(-inf,0]", None, 0.0),
    ("(0,5]", 0.0, 5.0),
    ("(5,15]", 5.0, 15.0),
    ("(15,30]", 15.0, 30.0),
    ("(30,60]", 30.0, 60.0),
    ("(60,inf)", 60.0, None),
)

# Risk bands of a late probability.
RISK_HIGH = 0.70
RISK_MEDIUM = 0.40

# Minimum OK deliveries for a route or driver to enter a rate ranking.
MIN_DELIVERIES_FOR_RATES = 50
