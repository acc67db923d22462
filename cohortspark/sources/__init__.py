"""Reading, validating and writing tables."""

from cohortspark.sources.tables import (
    INPUT_SCHEMAS,
    REQUIRED_COLUMNS,
    MissingColumnsError,
    check_required_columns,
    input_validation,
    read_code_dictionary_json,
    read_input,
    read_inputs,
    write_table,
)

__all__ = [
    "INPUT_SCHEMAS",
    "REQUIRED_COLUMNS",
    "MissingColumnsError",
    "check_required_columns",
    "input_validation",
    "read_code_dictionary_json",
    "read_input",
    "read_inputs",
    "write_table",
]
