"""Revenue analytics on Spark for payment, voucher and wallet data."""

__version__ = "0.2.0"
