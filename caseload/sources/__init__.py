"""Readers and writers for the case register, the camp list and the status reports."""

from caseload.sources.readers import (
    load_cases,
    read_camp_sites,
    read_case_register,
    read_status_updates,
    table_path,
)

__all__ = ["load_cases", "read_camp_sites", "read_case_register", "read_status_updates", "table_path"]
