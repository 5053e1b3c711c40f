"""DataFrame operators: dedupe, staging, star schema, reports, dashboards, analyses, log monitoring and checks."""
