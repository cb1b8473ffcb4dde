from hypothesis import HealthCheck, settings

# Disable timing checks: example runtimes are unreliable while a Spark session is running.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")
