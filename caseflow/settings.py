"""Column name constants and default parameters for the permit log."""

from dataclasses import dataclass
from datetime import datetime, time

CASE = "tramite_id"
ROW = "fila"
POSITION = "tarea_orden"
STEP = "step_no"
TASK_START = "fecha_inicia_tarea"
TASK_END = "fecha_finaliza_tarea"
TASK_NAME = "tarea_norm"
WORK_GROUP = "grupo_sgc"
EMPLOYEE = "funcionario"

# Sort keys that define a total order of the tasks within a case; nulls sort last.
TASK_ORDER = (POSITION, "tarea_id", ROW)

# Natural key of a task across extracts: case, position and normalized name.
TASK_KEY = (CASE, POSITION, TASK_NAME)

# PII columns: employee id, employee name and applicant. These are never persisted.
PERSONAL_COLUMNS = ("codfuncionario", "funcionario", "tercero")

# Task names from which case duration is measured, in priority order.
MILESTONES = ("AUTO DE INICIO", "ACTUACION JURIDICA")

# Default as-of timestamp that the built-in reports use to compute the age of open tasks.
REPORT_TIME = datetime(2026, 7, 1, 12)


@dataclass(frozen=True)
class Shift:
    """Business hours for a working day."""

    opens: time = time(7, 30)
    closes: time = time(17, 30)

    def __post_init__(self) -> None:
        if self.seconds <= 0:
            raise ValueError(
                f"a shift must close after it opens, got {self.opens} to {self.closes}"
            )

    @property
    def opening_second(self) -> int:
        return _second_of_day(self.opens)

    @property
    def seconds(self) -> int:
        return _second_of_day(self.closes) - self.opening_second


def _second_of_day(time_of_day: time) -> int:
    return time_of_day.hour * 3600 + time_of_day.minute * 60 + time_of_day.second


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive longitude and latitude bounds, in degrees."""

    west: float
    south: float
    east: float
    north: float

    def __post_init__(self) -> None:
        if self.west > self.east or self.south > self.north:
            raise ValueError(f"{self} has its edges the wrong way about")


OFFICE_SHIFT = Shift()

# Separate bounds for validating manually entered coordinates, filtering published features and the base map extent.
VALID_POINT_BOX = BoundingBox(west=-75.7, south=5.9, east=-75.3, north=6.6)
LAYER_BOX = BoundingBox(west=-75.70, south=6.04, east=-75.28, north=6.52)
BASEMAP_BOX = BoundingBox(
    west=-75.665796, south=6.068293, east=-75.319622, north=6.450710
)
BASEMAP_ZOOM = 14
