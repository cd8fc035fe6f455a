"""heliocrop: agro-weather and solar indicator jobs on Spark.

Raw archive bodies (JSON) become typed hourly and daily sun tables; staged
hourly rows become daily, monthly and seasonal crop and solar indicators.
Everything is a lazy DataFrame → DataFrame function; only sinks and jobs act.
"""

__version__ = "0.1.0"
