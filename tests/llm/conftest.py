from hypothesis import HealthCheck, settings

# Disable timing checks: Spark runs on the same machine, so per-example timings are unreliable.
settings.register_profile(
    "beside_spark",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("beside_spark")
