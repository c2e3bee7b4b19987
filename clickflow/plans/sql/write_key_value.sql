-- needs: snapshot_key_values
-- Final content of the audience hash: one value per field, as the daily counters give it.
SELECT field, value FROM snapshot_key_values
