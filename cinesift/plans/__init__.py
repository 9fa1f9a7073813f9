"""Jobs of ``(spark, data_dir)``: read the site's tables from ``data_dir``,
run the operators, store outputs through the session's table store and
return the result DataFrame."""
