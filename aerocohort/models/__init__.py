"""Models fitted on Spark. Only models and fixed-size summaries are collected to the driver."""
