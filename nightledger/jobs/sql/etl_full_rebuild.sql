-- uses: data_quality_report
SELECT * FROM data_quality_report
