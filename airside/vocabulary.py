"""Domain constants used in the tables. String comparisons are always case- and whitespace-sensitive."""

# Plane states.
IN_FLIGHT = "in flight"
READY_FOR_TAKE_OFF = "ready for take off"
MALFUNCTIONING = "malfunctioning"
UNDER_INSPECTION = "under mechanic inspection"
READY_FOR_INSPECTION = "ready for mechanic inspection"
PLANE_STATES = (
    IN_FLIGHT,
    READY_FOR_TAKE_OFF,
    MALFUNCTIONING,
    UNDER_INSPECTION,
    READY_FOR_INSPECTION,
)

# Runway statuses and usage modes.
FREE = "free"
BUSY = "busy"
RUNWAY_STATUSES = (FREE, BUSY)
TAKEOFF = "takeoff"
LANDING = "landing"
RUNWAY_MODES = (TAKEOFF, LANDING)

# Staff position ids and duty codes.
PILOT = 1
MECHANIC = 2
DISPATCHER = 3
POSITIONS = {PILOT: "pilot", MECHANIC: "mechanic", DISPATCHER: "dispatcher"}
POSITION_NAMES = tuple(POSITIONS.values())
DUTY_CODES = ("D001", "D002", "D003", "D004")

# Operator request types.
DISPATCHER_REQUEST = "dispatcher"
RUNWAY_REQUEST = "runway"
RUNWAY_UPDATE = "strip_update"
HIRE = "hire"
DELETE_PLANE = "delete_plane"
DELETE_EMPLOYEE = "delete_employee"

# A plane is airborne above the altitude threshold, and has arrived once strictly within the radius of its destination.
AIRBORNE_THRESHOLD_M = 100
ARRIVAL_RADIUS_KM = 20.0
