-- Reference result of categorize_safety_text in DuckDB SQL, after the shared table expressions.
SELECT description, incident_category FROM safety_category
