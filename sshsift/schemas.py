"""Input table schemas and column groups shared across jobs."""


def _names(flat_schema: str) -> tuple[str, ...]:
    return tuple(field.split()[0] for field in flat_schema.split(","))


# A line's position in the input. The pair is a unique key and breaks ties between equal timestamps.
POSITION_COLUMNS = ("source_file", "line_number")
POSITION_TYPE = "struct<source_file: string, line_number: bigint>"
EVENT_ORDER = ("event_time", *POSITION_COLUMNS)
EVENT_ORDER_TYPE = (
    "struct<event_time: timestamp, source_file: string, line_number: bigint>"
)
IDENTITY_COLUMNS = ("hostname", "source_ip", "username")

EVENT_SCHEMA = """
    source_file string, line_number bigint, event_time timestamp, utc_offset_minutes int,
    hostname string, username string, source_ip string, source_port int, status string,
    auth_method string, raw string
"""
EVENT_FIELDS = _names(EVENT_SCHEMA)

# Deduplication key for events, independent of input position and arrival time.
EVENT_CONTENT_SCHEMA = """
    event_time timestamp, hostname string, username string, source_ip string, source_port int,
    status string, auth_method string, raw string
"""
EVENT_CONTENT_FIELDS = _names(EVENT_CONTENT_SCHEMA)

ALERT_SCHEMA = """
    rule_id string, title string, severity string, mitre_techniques array<string>,
    source_ip string, hostnames array<string>, username string,
    first_seen timestamp, last_seen timestamp, event_count bigint, unique_users array<string>,
    description string, recommended_actions array<string>, evidence array<string>
"""
ALERT_FIELDS = _names(ALERT_SCHEMA)

SETTINGS_SCHEMA = """
    brute_force_threshold int, brute_force_window_minutes int,
    spray_user_threshold int, spray_window_minutes int,
    success_failure_threshold int, success_window_minutes int
"""

TABLE_SCHEMAS = {
    "auth_events": f"{EVENT_SCHEMA}, received_at timestamp",
    "log_lines": "source_file string, line_number bigint, raw string",
    "admin_lines": "source_file string, line_number bigint, raw string",
    "log_files": "source_file string, collected_at timestamp, file_bytes binary",
    "alert_archive": f"""
        alert_id bigint, run_id bigint, generated_at timestamp, {ALERT_SCHEMA},
        run_settings struct<{SETTINGS_SCHEMA}>
    """,
    "case_closures": """
        closure_id bigint, alert_id bigint, recorded_at timestamp, reviewer string,
        classification string, confidence string, false_positive_cause string, notes string
    """,
    "login_reviews": """
        review_id bigint, source_file string, line_number bigint, reviewed_at timestamp,
        verdict string
    """,
    "identity_events": """
        identity_event_id bigint, event_time timestamp, username string, event_kind string
    """,
    "host_assets": """
        hostname string, host_ip string, host_role string, criticality int,
        internet_facing boolean
    """,
    "account_history": """
        change_id bigint, username string, valid_from timestamp, account_kind string,
        privileged boolean, account_state string
    """,
    "approved_tests": """
        ticket_id bigint, cidr string, hostname string, starts_at timestamp, ends_at timestamp,
        ticket_state string
    """,
    "threat_indicators": """
        indicator_id bigint, cidr string, feed string, confidence int, listed_at timestamp,
        expires_at timestamp
    """,
    "network_ranges": """
        cidr string, net_zone string, country string, latitude double, longitude double
    """,
    "detection_profiles": f"profile_name string, {SETTINGS_SCHEMA}",
}
