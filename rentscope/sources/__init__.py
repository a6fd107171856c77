"""Declared schemas, table readers, delivery-file readers and the keyed listing stores."""
