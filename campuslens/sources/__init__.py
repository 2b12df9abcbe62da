"""Reading landed and warehouse tables."""

from campuslens.sources.tables import (
    ADMISSION_TEXT_COLUMNS,
    SURVEY_TEXT_COLUMNS,
    WAREHOUSE_TABLES,
    read_lines,
    read_table,
)

__all__ = ["ADMISSION_TEXT_COLUMNS", "SURVEY_TEXT_COLUMNS", "WAREHOUSE_TABLES", "read_lines",
           "read_table"]
