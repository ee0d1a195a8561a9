"""Reading and writing: CDM tables, study settings, validation, result sinks."""
