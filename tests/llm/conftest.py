"""Configure Hypothesis to generate deterministic examples with no deadline."""

from hypothesis import HealthCheck, settings

settings.register_profile(
    "corpus",
    deadline=None,
    derandomize=True,
    database=None,
    max_examples=200,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("corpus")
