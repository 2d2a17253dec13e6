"""A small recording with hand-computed expected output, shared by the export tests."""

from tests.builders import at, session, snapshot

SESSIONS = [
    session(1, at("05-08 23:00"), at("05-09 01:00")),
    session(2, at("05-09 10:00"), at("05-09 11:00")),
]
SNAPSHOTS = [
    snapshot(1, "AAA000", at("05-08 23:30")),
    snapshot(2, "ABC123", at("05-09 00:10"), registration="N1", altitude=1000),
    snapshot(3, "DEF456", at("05-09 00:30"), lat=10.0, snapshot='{"squawk":1200}'),
    snapshot(
        4,
        "ABC123",
        at("05-09 00:59:30"),
        callsign="UAL1 ",
        altitude=0,
        lat=40.5,
        lon=-73.75,
    ),
    snapshot(5, "FFF999", at("05-09 01:00")),
]
MESSAGES = [{"received_at": row["captured_at"]} for row in SNAPSHOTS]
RECORDING = {"sessions": SESSIONS, "snapshots": SNAPSHOTS, "messages": MESSAGES}

FIRST_SESSION_PATH = "sessions/1/aircraft_20260508_230000UTC.json"
SECOND_SESSION_PATH = "sessions/2/aircraft_20260509_100000UTC.json"
REPLAY_PATH = "replays/2026-05-09/1/aircraft_replay_20260508_230000UTC.json"
REPLAY_TEXT = (
    '{"now":1778288400.0,"messages":3,"aircraft":['
    '{"hex":"abc123","type":"adsb_icao","flight":"UAL1","alt_baro":0,'
    '"seen":30.0,"lat":40.5,"lon":-73.75,"seen_pos":30.0},'
    '{"hex":"def456","type":"adsb_icao","squawk":"1200","seen":1800.0}]}\n'
)


def hexes(document: dict) -> list[str]:
    """Return the aircraft hex addresses in document order."""
    return [entry["hex"] for entry in document["aircraft"]]
