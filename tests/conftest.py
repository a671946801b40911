from tests.support.fixtures import as_if_large, data_dir, frame, sample_dir, spark

__all__ = ["as_if_large", "data_dir", "frame", "sample_dir", "spark"]
