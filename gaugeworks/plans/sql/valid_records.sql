-- uses: decode_metric_records
SELECT d.*, arrived_at FROM decode_metric_records d JOIN metric_records USING (record_id)
WHERE status = 'valid'
