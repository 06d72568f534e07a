"""Trip-duration analytics on Spark: features, profiles, boosted trees and scoring."""

__version__ = "0.1.0"
